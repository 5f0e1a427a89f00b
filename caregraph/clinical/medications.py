"""Drug safety: drug-allergy alerts and concurrent medication use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.text import upper_columns
from caregraph.functions.times import end_epoch_seconds, parse_utc
from caregraph.graph.model import Node
from caregraph.operators.intervals import with_covering_aggregates
from caregraph.operators.ordered import max_of, min_of, ordered_groups, sum_of
from caregraph.operators.reshape import unpivot_groups
from caregraph.sources.export import Export
from caregraph.workspace import materialize

_VALID_ROW_FILTER = (
    "patient IS NOT NULL AND code IS NOT NULL AND start_time IS NOT NULL"
)


def find_allergy_alerts(medications: DataFrame, allergies: DataFrame) -> DataFrame:
    """Return prescriptions that started while the patient had an active allergy to that drug.

    An allergy whose stop time cannot be parsed is treated as ongoing.
    """
    is_severe = F.lit("SEVERE").isin(F.upper("severity1"), F.upper("severity2"))
    drug_allergies = (
        allergies.filter(_VALID_ROW_FILTER)
        .filter(F.upper("code_system") == Node.RXNORM.label)
        .select(
            *upper_columns("patient"),
            "code",
            "start_time",
            F.unix_seconds("start_time").alias("start"),
            end_epoch_seconds(parse_utc(F.col("stop_text"))).alias("stop"),
            F.coalesce(is_severe, F.lit(False)).alias("is_severe"),
        )
    )
    prescriptions = medications.filter(_VALID_ROW_FILTER).select(
        *upper_columns("patient"), "code", F.unix_seconds("start_time").alias("at")
    )
    with_allergies = with_covering_aggregates(
        prescriptions,
        drug_allergies,
        ["patient", "code"],
        allergy_since=min_of("start_time"),
        severe=max_of("is_severe"),
    )
    return with_allergies.filter(F.col("allergy_since").isNotNull()).select(
        "patient",
        "code",
        F.timestamp_seconds("at").alias("prescribed_at"),
        "allergy_since",
        "severe",
    )


def _add_running_totals(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Add the running sum of ``change`` per key, ordered by ``at``, both ``before`` and ``after`` each row."""
    with_totals = (
        ordered_groups(changes, keys, ["at"])
        .with_preceding(before=sum_of("change"))
        .rows()
    )
    return with_totals.withColumn(
        "after", F.coalesce("before", F.lit(0)) + F.col("change")
    )


def compute_peak_concurrent_drugs(medications: DataFrame) -> DataFrame:
    """Compute each patient's distinct drug count, peak concurrent drug count and when the peak was first reached.

    A sweep-line pass over start and stop events merges overlapping prescriptions to find when each drug becomes
    active or inactive. A second pass counts the active drugs.
    """
    prescriptions = medications.filter(_VALID_ROW_FILTER).filter(
        "stop_time IS NULL OR stop_time > start_time"
    )
    endpoint_deltas = [("start_time", F.lit(1)), ("stop_time", F.lit(-1))]
    prescription_changes = (
        unpivot_groups(
            prescriptions,
            [*upper_columns("patient"), "code"],
            endpoint_deltas,
            ["at", "change"],
        )
        .filter(F.col("at").isNotNull())
        .groupBy("patient", "code", "at")
        .agg(F.sum("change").alias("change"))
    )
    was_active = F.coalesce("before", F.lit(0)) > 0
    is_active = F.col("after") > 0
    drug_changes = (
        _add_running_totals(prescription_changes, ["patient", "code"])
        .filter(was_active != is_active)
        .groupBy("patient", "at")
        .agg(
            F.sum(F.when(is_active, 1).otherwise(-1)).alias("change"),
            F.count_if(F.isnull("before")).alias("n_new"),
        )
    )
    earliest_peak_order = F.struct("after", -F.unix_micros("at"))
    return (
        _add_running_totals(materialize(drug_changes, "drug-changes"), ["patient"])
        .groupBy("patient")
        .agg(
            F.sum("n_new").alias("n_drugs"),
            F.max("after").alias("peak_drugs"),
            F.max_by("at", earliest_peak_order).alias("peak_from"),
        )
    )


def allergy_medication_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`find_allergy_alerts` on an export's medications and allergies."""
    export = Export(spark, source_dir)
    return find_allergy_alerts(export["medications"], export["allergies"])


def concurrent_medications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`compute_peak_concurrent_drugs` on an export's medications."""
    return compute_peak_concurrent_drugs(Export(spark, source_dir)["medications"])
