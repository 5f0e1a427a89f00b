import json

import pytest
from pyspark.sql import functions as F

from caregraph.catalog.inventory import get_all_links, get_all_nodes
from caregraph.graph.model import Link, Node
from caregraph.graph.store import (
    LOAD_TIME,
    Graph,
    StoredGraph,
    PlaceholderFilteredGraph,
)
from caregraph.loading.clinical import load_conditions
from caregraph.loading.loader import DerivedGraph, Load, load_file
from caregraph.loading.parties import (
    load_organizations,
    load_patients,
    load_payers,
    load_providers,
)
from caregraph.loading.visits import load_claims, load_encounters
from caregraph.plans import PLANS
from caregraph.session import changed_settings
from caregraph.sources.buckets import BUCKET_BYTES_SETTING
from caregraph.sources.csv_files import write_csv
from caregraph.sources.export import Export
from caregraph.sources.schemas import DATASETS
from caregraph.sqltext import read_sql
from caregraph.workspace import map_concurrently
from tests.comparison import assert_matches_sql, run_sql
from tests.helpers import to_multiset, collect_tuples


def snapshot_graph(graph: Graph) -> tuple:
    return to_multiset(get_all_nodes(graph)), to_multiset(get_all_links(graph))


@pytest.fixture(scope="module")
def messy_content(messy_graph):
    return snapshot_graph(messy_graph)


def test_the_plans_write_27_labels_and_45_relationship_types():
    writes = [write for plan in PLANS.values() for write in plan.writes]
    node_writes = [
        write.dictionary or write.table
        for write in writes
        if isinstance(write.table, Node)
    ]
    link_writes = [write.table for write in writes if isinstance(write.table, Link)]
    assert (len(PLANS), len(node_writes), len(link_writes)) == (18, 51, 67)
    assert set(node_writes) == set(Node)
    assert set(link_writes) == set(Link)
    assert len(set(Node) - {Node.CODE}) == 27
    assert len({link.rel_type for link in Link}) == 45


def test_keys_are_unique_and_every_link_has_both_ends(messy_content):
    nodes, links = (list(rows.elements()) for rows in messy_content)
    keys = {(label, node_id) for label, node_id, _ in nodes}
    assert len(keys) == len(nodes)
    assert len({link[:5] for link in links}) == len(links)
    assert all(link[1:3] in keys and link[3:5] in keys for link in links)
    assert len({link[0] for link in links}) == 45


@pytest.mark.slow
def test_loading_file_by_file_and_then_all_again_equals_one_pass(
    spark, messy_dir, messy_content, tmp_path
):
    for dataset in PLANS:
        graph, export = load_file(spark, dataset, messy_dir, graph_dir=str(tmp_path))
    assert snapshot_graph(graph) == messy_content
    Load.of_datasets(export, PLANS).write(graph.folder)
    assert snapshot_graph(graph) == messy_content


def test_two_csv_files_loaded_one_by_one_equal_one_pass_over_the_tables(
    spark, data_dir, tmp_path
):
    tables = Export(spark, str(data_dir / "sf0.001"))
    datasets = ["encounters", "observations"]
    for name in datasets:
        in_file_order = (
            tables[name].coalesce(1).sortWithinPartitions(DATASETS[name].row_id)
        )
        write_csv(
            in_file_order.drop("line_no"), f"{tmp_path}/{name}.csv", DATASETS[name]
        )
        graph, _ = load_file(spark, name, str(tmp_path), graph_dir=f"{tmp_path}/graph")

    # CSV cannot tell an empty text from a missing one.
    as_in_csv = tables.replacing(
        **{name: tables[name].replace("", None) for name in datasets}
    )
    assert snapshot_graph(graph) == snapshot_graph(
        Load.of_datasets(as_in_csv, datasets).write()
    )


def test_after_a_changed_file_each_load_reports_what_a_first_load_of_it_would(
    spark, make_export
):
    def version(name: str, zipcode: int, state: str | None) -> Export:
        place = {"address": name, "city": name, "zip": zipcode}
        others = [{"id": "a"}, {"id": "b"}]
        parties = dict.fromkeys(["patient", "provider", "organization", "payer"], name)
        billed = {
            "appointmentid": name,
            "providerid": name,
            "primarypatientinsuranceid": name,
        }
        return make_export(
            patients=[{"id": "x", "race": name, **place}, *others],
            organizations=[{"id": "x", **place}, *others],
            providers=[{"id": "x", "organization": name, **place}, *others],
            payers=[{"id": "x", "state_headquartered": state, **place}, *others],
            encounters=[
                {"id": "x", "encounterclass": name, "code": zipcode, **parties},
                *others,
            ],
            claims=[{"id": "x", "diagnosis1": str(zipcode), **billed}],
        )

    earlier = version("a", 1, "OH")
    later = version("b", 2, None)

    def check(load) -> None:
        dataset = load.__name__.removeprefix("load_")
        graph = Load.with_prerequisites(earlier, dataset).write()
        reported = load(spark, later.folder, graph_dir=graph.folder).toArrow()
        assert_matches_sql(reported, read_sql(load.__name__), later.folder)
        if dataset == "patients":
            assert to_multiset(
                graph.links(Link.PATIENT_CITY).filter("src = 'X'")
            ) == to_multiset([("X", "A"), ("X", "B")])

    loads = [
        load_patients,
        load_organizations,
        load_providers,
        load_payers,
        load_encounters,
        load_claims,
    ]
    map_concurrently(spark, check, loads)


def test_a_rerun_does_not_even_change_load_times(spark, messy_dir, tmp_path):
    def load() -> list:
        graph, _ = load_file(
            spark, "procedures", messy_dir, "clinical_records.parquet", str(tmp_path)
        )
        return [
            to_multiset(table.read())
            for table in (
                graph.table(Node.PROCEDURE),
                graph.table(Node.CODE),
                graph.rejects,
            )
        ]

    assert load() == load()
    assert (
        StoredGraph(spark, str(tmp_path))
        .table(Node.PROCEDURE)
        .read()
        .filter(F.isnull(LOAD_TIME))
        .isEmpty()
    )


def test_a_derived_graph_equals_the_stored_one(spark, messy_dir, messy_graph):
    derived = DerivedGraph(Export(spark, messy_dir))
    for table in (Node.ADDRESS, Link.HAS_PAYER, Link.ORGANIZATION_ADDRESS):
        assert sorted(map(str, collect_tuples(derived.rows(table)))) == sorted(
            map(str, collect_tuples(messy_graph.rows(table)))
        )


def test_customer_links_mirror_payer_links(messy_graph):
    covers = messy_graph.links(Link.HAS_PAYER, "patient", "payer").drop("cover_type")
    assert to_multiset(
        messy_graph.links(Link.HAS_CUSTOMER, "payer", "patient").select(*covers.columns)
    ) == to_multiset(covers)


def test_filler_codes_can_be_left_out(messy_graph):
    reasons = collect_tuples(messy_graph.links(Link.ENCOUNTER_DIAGNOSIS))
    real_reasons = [link for link in reasons if link[1] != "-999"]
    without = PlaceholderFilteredGraph(messy_graph)
    assert real_reasons != reasons
    assert to_multiset(without.links(Link.ENCOUNTER_DIAGNOSIS)) == to_multiset(
        real_reasons
    )
    assert without.links(Link.HAS_ALLERGY_CODE).filter("dst.code = '-999'").isEmpty()
    assert without.nodes(Node.LOINC).filter("code = 'UNKNOWN'").isEmpty()


def test_rows_whose_key_stays_null_are_set_aside(messy_dir, messy_graph):
    expected = run_sql(
        f"""SELECT dataset, 'unmapped_state' AS reason, lower(id) AS row
        FROM ({read_sql("party_places")}) WHERE state IS NULL
        UNION ALL SELECT dataset, 'missing_time', line_no::VARCHAR FROM clinical_records
                  WHERE dataset = 'procedures' AND (start_time IS NULL OR stop_time IS NULL)
        UNION ALL SELECT dataset, 'missing_start', line_no::VARCHAR FROM clinical_records
                  WHERE dataset = 'allergies' AND start_time IS NULL""",
        messy_dir,
    )
    rejects = [
        (dataset, reason, str(json.loads(record)[DATASETS[dataset].row_id]))
        for dataset, reason, record in collect_tuples(messy_graph.rejects.read())
    ]
    assert to_multiset(rejects) == to_multiset(
        [tuple(row.values()) for row in expected.to_pylist()]
    )


def test_payers_leave_stored_coordinates_alone(spark, make_export, tmp_path):
    place = {"address": "1 Main St", "zip": 7}
    export = make_export(
        patients=[{"id": "p", "lat": 1.5, **place}], payers=[{"id": "y", **place}]
    )
    Load(
        export,
        lambda plan, write: plan.dataset == "patients" and write.table is Node.ADDRESS,
    ).write(str(tmp_path))
    load_payers(spark, export.folder, graph_dir=str(tmp_path))
    addresses = StoredGraph(spark, str(tmp_path)).nodes(Node.ADDRESS)
    assert collect_tuples(addresses) == [("1 MAIN ST", 7, 1.5, -999.0, "payers", True)]


def test_links_never_create_their_ends(spark, make_export, tmp_path):
    condition = {"line_no": 1, "dataset": "conditions", "encounter": "e", "code": 7}
    export = make_export(encounters=[{"id": "e"}], clinical_records=[condition])
    assert load_conditions(spark, export.folder, graph_dir=str(tmp_path)).isEmpty()
    assert collect_tuples(StoredGraph(spark, str(tmp_path)).nodes(Node.SNOMEDCT)) == [
        ("7", "UNKNOWN")
    ]


@pytest.mark.parametrize("file_name", ["wide.parquet", "wide.csv"])
def test_claims_may_have_more_diagnosis_columns(spark, make_export, file_name):
    export = make_export(claims=[{"id": "c", "diagnosis1": "10"}])
    wide = export["claims"].withColumn("DIAGNOSIS12", F.lit("9"))
    path = f"{export.folder}/{file_name}"
    if file_name.endswith("csv"):
        write_csv(wide, path, DATASETS["claims"])
    else:
        wide.write.parquet(path)
    assert collect_tuples(
        load_claims(spark, export.folder, file_name).select("diagnosis_codes")
    ) == [("9,10",)]


def test_a_load_gets_the_same_rows_from_18_csv_files_as_from_the_tables(
    spark, data_dir, tmp_path
):
    tables = Export(spark, str(data_dir / "sf0.001"))
    files = Export(spark, str(tmp_path))

    def read_back(name: str) -> None:
        write_csv(tables[name].coalesce(1), f"{tmp_path}/{name}.csv", DATASETS[name])
        # CSV has one form for an empty text and a missing one.
        assert to_multiset(files[name]) == to_multiset(
            tables[name].replace("", None)
        ), name

    map_concurrently(spark, read_back, PLANS)


def test_a_graph_in_buckets_holds_the_same_as_a_small_one(
    spark, messy_dir, messy_graph
):
    export = Export(spark, messy_dir)
    tables = [Link.HAD_ENCOUNTER, Link.HAS_TRANSACTION, Link.HAS_REACTION_CODE]
    some = export.replacing(
        **{name: export[name].filter("id < '8'") for name in ("patients", "claims")}
    )
    with changed_settings(spark, {BUCKET_BYTES_SETTING: "2000"}):
        graph = Load.of_tables(some, tables).write()
        Load.of_tables(export, tables).write(graph.folder)
    for table in (*tables, Node.CLAIM):
        assert graph.table(table).is_bucketed()
        assert sorted(map(str, collect_tuples(graph.rows(table)))) == sorted(
            map(str, collect_tuples(messy_graph.rows(table)))
        )
