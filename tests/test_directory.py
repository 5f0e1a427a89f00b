"""Tests for login against the graph's patient name index. All patient data is synthetic."""

from pathlib import Path

import pytest

from caregraph.graph.model import Node
from caregraph.graph.store import StoredGraph
from caregraph.loading.loader import Load
from caregraph.portal.directory import PatientNameIndex, log_in_from_graph
from caregraph.sources.tables import KeyedTable
from caregraph.workspace import map_concurrently
from tests.helpers import (
    to_multiset,
    count_spark_jobs,
    leaving_no_files,
    get_physical_plan,
    collect_tuples,
    count_scanned_rows,
)


def make_person_rows(**names: str) -> list[dict]:
    columns = ("id", "first_name", "last_name")
    return [
        dict(zip(columns, [patient_id, *name.split("/")], strict=False))
        for patient_id, name in names.items()
    ]


def collect_lookup_results(
    spark, name_index: PatientNameIndex, *names: str
) -> list[tuple]:
    def attempt_login(name: str) -> tuple:
        [row] = collect_tuples(
            name_index.log_in(*name.split("/")).select("outcome", "patient")
        )
        return row

    return map_concurrently(spark, attempt_login, names)


@pytest.fixture
def load(make_export, tmp_path):
    return lambda **names: Load.of_tables(
        make_export(patients=make_person_rows(**names)), [Node.PATIENT]
    ).write(str(tmp_path))


def test_login_prunes_partitions_runs_few_jobs_and_writes_no_files(
    spark, load, tmp_path
):
    other_patients = {f"p{i}": f"N{i}/Doe" for i in range(800)}
    name_index = PatientNameIndex(
        load(
            a="Ann/Groß",
            b="Bo/Lee",
            c="BO/lee",
            d="Dee",
            e="Eve Ann/Lee",
            **other_patients,
        )
    )
    name_index.refresh()
    paths_before = set(Path(tmp_path).rglob("*"))
    with leaving_no_files(spark):
        assert collect_tuples(name_index.log_in("aNN", "gross")) == [
            ("matched", 1, "A", "Ann Gross")
        ]
        assert collect_tuples(name_index.log_in(None, "Lee")) == [
            ("missing", 0, None, None)
        ]
        assert collect_lookup_results(
            spark, name_index, "bo/Lee", "Dee/Unknown", "Eve/Ann Lee"
        ) == [("ambiguous", None), ("no_match", None), ("invalid", None)]
        assert (
            count_spark_jobs(spark, lambda: name_index.log_in("Bo", "Lee").collect())
            <= 10
        )
    assert set(Path(tmp_path).rglob("*")) == paths_before
    login_df = name_index.log_in("Bo", "Lee")
    assert any(
        "key_bucket" in line
        for line in get_physical_plan(login_df).splitlines()
        if line.startswith("PartitionFilters")
    )
    assert count_scanned_rows(login_df) < len(other_patients) / 8


def test_name_changes_apply_immediately_and_interrupted_refresh_recovers(
    spark, load, monkeypatch
):
    name_index = PatientNameIndex(load(a="Ann/Lee", b="Bo/Lee", c="Cy/Lee"))
    assert collect_lookup_results(spark, name_index, "Ann/Lee") == [("matched", "A")]
    name_index.refresh()
    load(a="Ann/Roe", c="Cy", d="Bo/Lee")
    original_put = KeyedTable.put

    def failing_put(table: KeyedTable, rows, **options) -> None:
        if table.path.endswith("entries"):
            raise OSError("storage went away")
        original_put(table, rows, **options)

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="storage went away"
    ):
        patched.setattr(KeyedTable, "put", failing_put)
        name_index.refresh()
    assert not name_index.is_current()
    names = ("Ann/Lee", "Ann/Roe", "Bo/Lee", "Cy/Lee")
    expected = [
        ("no_match", None),
        ("matched", "A"),
        ("ambiguous", None),
        ("no_match", None),
    ]
    assert collect_lookup_results(spark, name_index, *names) == expected

    monkeypatch.delattr(KeyedTable, "replace")
    name_index.refresh()
    assert (
        name_index.is_current()
        and collect_lookup_results(spark, name_index, *names) == expected
    )
    assert to_multiset(name_index.read()) == to_multiset(
        [("A", "ANN", "ROE"), ("B", "BO", "LEE"), ("D", "BO", "LEE")]
    )


def test_account_is_closed_only_by_patients_own_request(spark, make_export):
    # Synthetic chat messages.
    turns = [
        ("user", "A", "Please CLOSE my Account."),
        ("assistant", "b", "close my account"),
    ]
    turns += [
        ("user", "c", "close  my account"),
        ("user", None, "close my account"),
        ("user", "c", None),
    ]
    messages = [
        dict(zip(("sender", "patient", "message"), turn, strict=True)) for turn in turns
    ]
    messages += [
        {"sender": "login", "first_name": name, "last_name": "Lee"}
        for name in ("Ann", "Bo", "Cy")
    ]
    export = make_export(
        patients=make_person_rows(a="Ann/Lee", b="Bo/Lee", c="Cy/Lee"),
        chat_messages=[
            message | {"message_id": message_id}
            for message_id, message in enumerate(messages)
        ],
    )
    logins_df = log_in_from_graph(spark, export.folder).select(
        "message_id", "outcome", "patient"
    )
    assert sorted(collect_tuples(logins_df)) == [
        (5, "no_match", None),
        (6, "matched", "B"),
        (7, "matched", "C"),
    ]


def test_login_returns_no_match_when_graph_has_no_patients(spark, tmp_path):
    name_index = PatientNameIndex(StoredGraph(spark, str(tmp_path)))
    name_index.refresh()
    assert name_index.is_current() and collect_lookup_results(
        spark, name_index, "Ann/Lee"
    ) == [("no_match", None)]
