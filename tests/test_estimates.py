"""Tests that sketch-based estimates stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from caregraph.clinical.conditions import similar_patients
from caregraph.clinical.measurements import approx_observation_ranges
from caregraph.clinical.reach import approx_patients_per_code, compute_code_reach
from caregraph.sqltext import expand_includes, read_sql
from tests.comparison import run_sql
from tests.helpers import to_multiset, collect_tuples


@pytest.mark.parametrize("export", ["large_dir", "messy_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, export):
    export_dir = request.getfixturevalue(export)
    query = """
        SELECT * FROM estimated FULL JOIN (
            SELECT dataset, upper(code) AS code, count(*) AS exact_rows,
                   count(DISTINCT upper(patient)) AS patients, count(DISTINCT upper(encounter)) AS encounters
            FROM {{clinical_events}} WHERE code IS NOT NULL GROUP BY 1, 2
        ) USING (dataset, code)"""
    estimated = approx_patients_per_code(spark, export_dir).toArrow()
    for row in run_sql(
        expand_includes(query), export_dir, estimated=estimated
    ).to_pylist():
        assert row["n_rows"] == row["exact_rows"]
        assert row["approx_patients"] == pytest.approx(row["patients"], rel=0.05, abs=2)
        assert row["approx_encounters"] == pytest.approx(
            row["encounters"], rel=0.05, abs=2
        )


def test_large_group_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    events_df = spark.range(0, 300_000, 1, 3).selectExpr(
        "'observations' AS dataset",
        "'c' AS code",
        "string(id % 70000) AS patient",
        "string(id) AS encounter",
    )
    [(*_, n_patients, n_encounters)] = collect_tuples(compute_code_reach(events_df))
    assert (n_patients, n_encounters) == pytest.approx((70_000, 300_000), rel=0.05)
    duplicated_df = events_df.union(events_df).repartition(7, F.reverse("encounter"))
    assert collect_tuples(compute_code_reach(duplicated_df)) == [
        ("observations", "C", 600_000, n_patients, n_encounters)
    ]


@pytest.mark.parametrize("export", ["large_dir", "messy_dir"])
def test_approx_quantiles_are_observed_values_within_rank_error(spark, request, export):
    export_dir = request.getfixturevalue(export)
    query = """
        SELECT * FROM estimated
        FULL JOIN (SELECT code, units, list(measured) AS exact FROM {{measurements}} GROUP BY 1, 2)
        USING (code, units)"""
    estimated = approx_observation_ranges(spark, export_dir).toArrow()
    for row in run_sql(
        expand_includes(query), export_dir, estimated=estimated
    ).to_pylist():
        values = row["exact"]
        assert row["n_values"] == len(values)
        assert row["p05"] <= row["p50"] <= row["p95"]
        for column, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert row[column] in values
            assert (
                sum(value < row[column] for value in values) / len(values)
                <= quantile + 0.01
            )
            assert (
                sum(value <= row[column] for value in values) / len(values)
                >= quantile - 0.01
            )


@pytest.mark.parametrize("export", ["messy_dir", "large_dir"])
def test_similar_patients_matches_reference_sql(spark, request, export):
    export_dir = request.getfixturevalue(export)
    expected = [
        tuple(row.values())
        for row in run_sql(read_sql("most_similar_patients"), export_dir).to_pylist()
    ]
    assert expected and to_multiset(similar_patients(spark, export_dir)) == to_multiset(
        expected
    )
