from caregraph.quality.losses import merged_observation_losses
from caregraph.quality.profile import PROFILED_TABLES, missing_value_profile
from caregraph.quality.references import dangling_references
from caregraph.sources.tables import read_published
from tests.exports import utc
from tests.helpers import to_multiset, collect_tuples


def test_writes_every_dangling_reference(spark, make_export, tmp_path):
    export = make_export(
        encounters=[{"id": "e", "patient": "nobody"}],
        claims=[{"id": "c", "appointmentid": "E", "primarypatientinsuranceid": "0"}],
        clinical_records=[
            {"line_no": 5, "dataset": "medications", "encounter": "e ", "payer": "e"}
        ],
    )
    dangling_references(spark, export.folder, str(tmp_path))
    assert to_multiset(read_published(spark, str(tmp_path))) == to_multiset(
        [
            ("encounters", "patient", "nobody", "e"),
            ("claims", "primarypatientinsuranceid", "0", "c"),
            ("medications", "encounter", "e ", "5"),
            ("medications", "payer", "e", "5"),
        ]
    )


def test_writes_unmerged_link_for_each_distinct_observation(
    spark, make_export, tmp_path
):
    observations = [
        {"line_no": line_no, "encounter": "e", "code": "c", "obs_value": value}
        for line_no, value in enumerate("121")
    ]
    export = make_export(encounters=[{"id": "e"}], observations=observations)
    assert to_multiset(
        merged_observation_losses(spark, export.folder, str(tmp_path))
    ) == to_multiset([("E", "C", 3, 1, "1", True)])
    assert to_multiset(
        read_published(spark, str(tmp_path)).select("obs_value", "n_rows")
    ) == to_multiset([("1", 2), ("2", 1)])


def test_profile_counts_nulls_blanks_and_placeholder_values_separately(
    spark, make_export
):
    cities = [None, "", "  ", "\t", "unknown", "Unknown "]
    export = make_export(
        patients=[
            {"id": str(i), "city": city, "zip": -999 + i}
            for i, city in enumerate(cities)
        ],
        encounters=[
            {
                "id": "e",
                "start_time": utc("1900-01-01"),
                "stop_time": utc("1900-01-01 00:00:01"),
            }
        ]
        * 2,
    )
    profile = {
        row[:2]: row[2:]
        for row in collect_tuples(missing_value_profile(spark, export.folder))
    }
    assert set(profile) == {
        (table, column) for table in PROFILED_TABLES for column in export[table].columns
    }
    assert profile["patients", "city"] == (6, 1, 2, 1)
    assert profile["patients", "zip"] == (6, 0, 0, 1)
    assert profile["patients", "birthdate"] == (6, 6, 0, 0)
    assert profile["encounters", "start_time"] == (2, 0, 0, 2)
    assert profile["encounters", "stop_time"] == (2, 0, 0, 0)
    assert profile["payers", "id"] == (0, 0, 0, 0)
