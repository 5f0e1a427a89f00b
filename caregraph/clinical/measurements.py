"""Numeric observations: per-patient trends and population percentiles to compare them with."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.cleaning import clean_text
from caregraph.functions.numbers import is_measurement
from caregraph.functions.text import upper_columns
from caregraph.operators.ranking import top_k
from caregraph.sources.export import Export

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def extract_measurements(observations: DataFrame) -> DataFrame:
    """Return observations that have a code and a numeric value, parsed into ``value``. Units are not converted."""
    return observations.filter(
        F.col("code").isNotNull() & is_measurement(F.col("obs_value"))
    ).select(
        *upper_columns("patient", "code"),
        clean_text("units").alias("units"),
        "obs_time",
        "line_no",
        F.col("obs_value").try_cast("double").alias("value"),
    )


def compute_trends(measurements: DataFrame) -> DataFrame:
    """Compute the latest, previous, min, max and mean value per patient, code and units.

    Readings with the same timestamp are deduplicated, keeping the one with the highest ``line_no``.
    """
    series_keys = ["patient", "code", "units"]
    readings = (
        measurements.filter(
            "patient IS NOT NULL AND code IS NOT NULL AND obs_time IS NOT NULL"
        )
        .groupBy(*series_keys, "obs_time")
        .agg(F.max_by("value", "line_no").alias("value"))
    )
    stats = readings.groupBy(*series_keys).agg(
        F.count("*").alias("n_readings"),
        F.max("obs_time").alias("latest_time"),
        F.max_by("value", "obs_time").alias("latest_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )
    previous_readings = top_k(readings, series_keys, [F.desc("obs_time")], 2).filter(
        "place = 2"
    )
    return stats.join(
        previous_readings.selectExpr(*series_keys, "value AS previous_value"),
        series_keys,
        "left",
    ).select(
        *series_keys,
        "n_readings",
        "latest_time",
        "latest_value",
        "previous_value",
        "min_value",
        "max_value",
        "mean_value",
    )


def compute_percentiles(measurements: DataFrame) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th percentiles per code and units, using mergeable sketches."""
    stats = measurements.groupBy("code", "units").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return stats.withColumns(quantile_columns).drop("quantiles")


def observation_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`compute_trends` on all measurements in an export."""
    return compute_trends(
        extract_measurements(Export(spark, source_dir)["observations"])
    )


def approx_observation_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`compute_percentiles` on all measurements in an export."""
    return compute_percentiles(
        extract_measurements(Export(spark, source_dir)["observations"])
    )
