from datetime import date

import pyarrow.parquet as pq
import pytest
from caregraph.deliveries.landing import (
    ingest_lines,
    ingest_observations,
    read_delivery_folders,
)
from caregraph.deliveries.lines import CONDITION_FILE, parse_lines
from caregraph.deliveries.validation import validate_deliveries
from caregraph.sources.export import Export
from caregraph.sources.tables import read_published
from tests.exports import make_export_lines, create_df
from tests.helpers import to_multiset, collect_tuples

HEADER = "START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION"
LONG_TEXT = 'say "so", ' * 20_000

# Synthetic CSV lines, most of them deliberately malformed.
EXPECTED_STATUS_BY_LINE = {
    None: "empty",
    "": "empty",
    HEADER: "header",
    " ": "bad_shape",
    ",,,e,7": "bad_shape",
    ",,,e,7,,": "bad_shape",
    ',,,e,7,"open': "bad_shape",
    ',,,e,7,in"side': "bad_shape",
    ',,,e,7,"closed" ': "bad_shape",
    HEADER.lower(): "bad_value",
    "2023-02-29,,,e,7,": "bad_value",
    ",,,e, 7,": "bad_value",
    f",,,e,{'9' * 19},": "bad_value",
    ',,,"",7,': "no_key",
    '"2024-02-29",,,e,"-07",""""': "ok",
    ',,,long,7,"' + LONG_TEXT.replace('"', '""') + '"': "ok",
}


def test_parse_lines_assigns_status_and_parses_valid_lines(spark):
    lines = [
        (line_no, 1, CONDITION_FILE.name, text)
        for line_no, text in enumerate(EXPECTED_STATUS_BY_LINE)
    ]
    parsed_df = parse_lines(
        create_df(
            spark, "line_no bigint, delivery bigint, file_name, line_text", lines
        ),
        CONDITION_FILE,
    )
    assert (
        dict(collect_tuples(parsed_df.select("line_text", "verdict")))
        == EXPECTED_STATUS_BY_LINE
    )
    assert to_multiset(
        parsed_df.filter("verdict = 'ok'").select(*CONDITION_FILE.columns)
    ) == to_multiset(
        [
            (date(2024, 2, 29), None, None, "e", -7, '"'),
            (None, None, None, "long", 7, LONG_TEXT),
        ]
    )


def test_invalid_lines_are_quarantined_with_raw_text(spark, make_export, tmp_path):
    lines = [
        {"file_name": CONDITION_FILE.name, "line_text": text}
        for text in EXPECTED_STATUS_BY_LINE
    ]
    lines.append({"file_name": "notes.csv", "line_text": "unexpected"})
    export = make_export(
        export_lines=[
            {"line_no": line_no, "delivery": 1, **line}
            for line_no, line in enumerate(lines)
        ]
    )

    report_df = validate_deliveries(spark, export.folder, str(tmp_path))
    assert sum(row.n_lines for row in report_df.collect()) == len(lines)
    invalid_lines = {
        text: status
        for text, status in EXPECTED_STATUS_BY_LINE.items()
        if status in ("bad_shape", "bad_value", "no_key")
    }
    quarantine_df = read_published(spark, str(tmp_path)).select("line_text", "verdict")
    assert dict(collect_tuples(quarantine_df)) == invalid_lines | {
        "unexpected": "bad_shape"
    }


def test_ingest_delivery_folders_isolates_malformed_lines(spark, tmp_path):
    for delivery, text in {
        1: f'{HEADER}\r\n,,,a,1,"open\r\n,,,b,2,\r\n',
        2: ",,,c,3,",
    }.items():
        (tmp_path / f"delivery={delivery}").mkdir()
        (tmp_path / f"delivery={delivery}" / CONDITION_FILE.name).write_bytes(
            text.encode()
        )

    lines_df = read_delivery_folders(spark, str(tmp_path), CONDITION_FILE.name)
    ingested_df = ingest_lines(lines_df, CONDITION_FILE, f"{tmp_path}/landed")
    assert to_multiset(
        ingested_df.select("line_no", "delivery", "encounter", "code")
    ) == to_multiset([(3, 1, "b", 2), (4, 2, "c", 3)])
    assert collect_tuples(
        read_published(spark, f"{tmp_path}/landed/quarantine").select("line_text")
    ) == [(',,,a,1,"open',)]
    assert read_delivery_folders(spark, str(tmp_path), "encounters.csv").isEmpty()


def test_ingest_observations_partitions_by_year_and_is_idempotent(spark, tmp_path):
    (tmp_path / "observations.csv").write_text(
        "DATE,PATIENT,ENCOUNTER,CATEGORY,CODE,DESCRIPTION,VALUE,UNITS,TYPE\n"
        '2024-01-01T00:00:00Z,,,,,,"a\nb",,\n,,,,,,12.,,\n'
    )
    for _ in range(2):
        ingest_observations(spark, f"{tmp_path}/observations.csv", f"{tmp_path}/landed")
    ingested_df = read_published(spark, f"{tmp_path}/landed").select(
        "line_no", "obs_value", "obs_year"
    )
    assert to_multiset(ingested_df) == to_multiset(
        [(1, "a\nb", 2024), (2, "12.", None)]
    )
    assert list(tmp_path.glob("landed/*/obs_year=2024"))


@pytest.fixture
def corrections(make_export) -> Export:
    """Build two deliveries with line numbers out of delivery order. One condition arrives before its encounter."""
    lines = make_export_lines(
        (2, "encounters", "e,,,,,,,,,,,30,,,"),
        (2, "encounters", "E,,,,,,,,,,,20,,,"),
        (1, "encounters", "e,,,,,,,,,,,40,,,"),
        (2, "encounters", "late,,,,,,,,,,,10,,,"),
        (2, "conditions", "2024-03-09,,,e,7,Cough"),
        (1, "conditions", "2024-01-01,2024-01-02,,e,7,Whooping"),
        (1, "conditions", ",,,late,8,Rash"),
        (2, "conditions", ",,,,8,"),
    )
    return make_export(export_lines=lines)
