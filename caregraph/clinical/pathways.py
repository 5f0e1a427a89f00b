"""Treatment pathways: the sequence of drugs, procedures and care plans that patients receive for a diagnosis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregraph.functions.text import upper_columns
from caregraph.functions.times import SECONDS_PER_DAY
from caregraph.operators.joins import lookup_join
from caregraph.sources.export import Export
from caregraph.sources.records import registered_encounters
from caregraph.workspace import materialize

TREATMENT_DATASETS = ("medications", "procedures", "careplans")
PATHWAY_START = "START"


def build_patient_pathways(export: Export) -> DataFrame:
    """Return each patient's distinct treatments per ``reasoncode``, numbered as ``step`` by earliest start time.

    A ``treatment`` is a dataset and code, such as ``medications:7000123``, and is attributed to the patient of its
    encounter. ``gap_seconds`` is the time since ``previous_treatment``. Treatments are deduplicated before the
    window, so even for a skewed catch-all patient the partition size is bounded by the code dictionaries.
    """
    records = export["clinical_records"].filter(
        F.col("dataset").isin(*TREATMENT_DATASETS)
    )
    records = records.select(
        *upper_columns("encounter"), "dataset", "code", "reasoncode", "start_time"
    ).dropna()
    first_occurrences = (
        lookup_join(records, registered_encounters(export), "encounter")
        .groupBy(
            "patient",
            "reasoncode",
            F.concat_ws(":", "dataset", "code").alias("treatment"),
        )
        .agg(F.min(F.unix_seconds("start_time")).alias("began"))
    )
    pathway_window = Window.partitionBy("patient", "reasoncode").orderBy(
        "began", "treatment"
    )
    return first_occurrences.select(
        "patient",
        "reasoncode",
        F.row_number().over(pathway_window).alias("step"),
        F.lag("treatment", default=PATHWAY_START)
        .over(pathway_window)
        .alias("previous_treatment"),
        "treatment",
        (F.col("began") - F.lag("began").over(pathway_window)).alias("gap_seconds"),
    )


def treatment_pathways(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count patients per diagnosis, step and treatment transition, with the mean gap in days.

    ``patient_share`` is that count as a fraction of all patients treated for the diagnosis.
    """
    transition_keys = ["reasoncode", "step", "previous_treatment", "treatment"]
    transitions = build_patient_pathways(Export(spark, source_dir)).groupBy(
        *transition_keys
    )
    mean_gap = F.avg("gap_seconds") / SECONDS_PER_DAY
    transitions = materialize(
        transitions.agg(
            F.count("*").alias("n_patients"), mean_gap.alias("mean_gap_days")
        ),
        "moves",
    )
    treated_counts = (
        transitions.filter("step = 1")
        .groupBy("reasoncode")
        .agg(F.sum("n_patients").alias("n_treated"))
    )
    share = (F.col("n_patients") / F.col("n_treated")).alias("patient_share")
    return lookup_join(transitions, treated_counts, "reasoncode").select(
        *transition_keys, "n_patients", share, "mean_gap_days"
    )
