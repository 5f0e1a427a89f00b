"""Insurance coverage: point-in-time lookups and continuous coverage spells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.text import upper_columns
from caregraph.functions.times import MAX_EPOCH_SECONDS, end_epoch_seconds
from caregraph.operators.intervals import merge_intervals, with_covering_aggregates
from caregraph.operators.ordered import max_of
from caregraph.sources.export import Export


def get_coverage_periods(payer_transitions: DataFrame) -> DataFrame:
    """Return periods that have a patient, payer and start date as intervals. A null end date is open-ended."""
    return payer_transitions.filter(
        "patient IS NOT NULL AND payer IS NOT NULL AND start_date IS NOT NULL"
    ).select(
        *upper_columns("patient", "payer", "secondary_payer", "memberid"),
        "line_no",
        F.unix_seconds("start_date").alias("start"),
        end_epoch_seconds("end_date").alias("stop"),
    )


def coverage_at_encounter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the coverage active at the start of each encounter and check it against the billed payer.

    If periods overlap, the one with the latest start is used. ``verdict`` is ``uncovered``, ``primary``,
    ``secondary`` or ``mismatch``.
    """
    export = Export(spark, source_dir)
    encounters = export["encounters"].select(
        *upper_columns("patient", encounter="id", billed_payer="payer"),
        F.unix_seconds("start_time").alias("at"),
    )
    latest_period = max_of(
        F.struct("start", "line_no", "payer", "secondary_payer", "memberid")
    )
    with_coverage = with_covering_aggregates(
        encounters,
        get_coverage_periods(export["payer_transitions"]),
        ["patient"],
        period=latest_period,
    )
    verdict = (
        F.when(F.isnull("period"), "uncovered")
        .when(F.col("billed_payer") == F.col("period.payer"), "primary")
        .when(F.col("billed_payer") == F.col("period.secondary_payer"), "secondary")
        .otherwise("mismatch")
    )
    return with_coverage.select(
        "encounter",
        "billed_payer",
        F.col("period.payer").alias("covering_payer"),
        "period.memberid",
        verdict.alias("verdict"),
    )


def coverage_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge primary coverage into continuous spells per patient and payer, with the gap since the previous spell."""
    keys = ["patient", "payer"]
    periods = get_coverage_periods(
        Export(spark, source_dir)["payer_transitions"]
    ).filter("start < stop")
    spells = merge_intervals(
        periods.select(*keys, "start", "stop")
        .distinct()
        .withColumn("weight", F.lit(1)),
        keys,
    )
    return spells.select(
        *keys,
        F.timestamp_seconds("start").alias("spell_start"),
        F.timestamp_seconds(F.nullif("stop", F.lit(MAX_EPOCH_SECONDS))).alias(
            "spell_end"
        ),
        F.col("weight").alias("n_periods"),
        F.col("gap").alias("gap_seconds"),
    )
