"""Population-level condition analyses: prevalence, comorbidity and patient similarity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.clinical.timeline import is_alive
from caregraph.functions.cleaning import clean_text
from caregraph.functions.numbers import bucketize
from caregraph.functions.text import upper_columns
from caregraph.functions.times import REPORT_DAY, age_in_years
from caregraph.operators.cooccurrence import count_pairs
from caregraph.operators.joins import lookup_join
from caregraph.operators.set_similarity import nearest_sets
from caregraph.plans.parties import patient_gender
from caregraph.sources.export import Export
from caregraph.sources.records import deduplicate_encounters

AGE_BAND_LIMITS = (17, 44, 64)
MIN_SHARED_PATIENTS = 3

NUM_NEIGHBOURS = 5
MIN_SIMILARITY = 0.3
MIN_CONDITIONS = 3


def get_patient_conditions(conditions: DataFrame) -> DataFrame:
    """Return distinct (patient, condition code) pairs as ``owner`` and ``item``."""
    valid_conditions = conditions.filter("patient IS NOT NULL AND code IS NOT NULL")
    return valid_conditions.selectExpr(
        "upper(patient) AS owner", "code AS item"
    ).distinct()


def condition_prevalence(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compute each condition's lifetime prevalence among patients alive on ``day``, by state, gender and age band.

    As in the graph, a condition is attributed to the patient of its encounter.
    """
    export = Export(spark, source_dir)
    group_keys = ["state", "gender", "age_band"]
    living_patients = (
        export["patients"]
        .filter((F.col("birthdate") < day) & is_alive(day))
        .select(
            F.upper("id"),
            clean_text("state"),
            patient_gender(),
            bucketize(age_in_years(F.col("birthdate"), F.lit(day)), AGE_BAND_LIMITS),
        )
        .toDF("patient", *group_keys)
    )
    conditions = (
        export["conditions"]
        .filter(F.col("code").isNotNull())
        .select(*upper_columns("encounter"), "code")
    )
    patient_conditions = (
        lookup_join(
            conditions, deduplicate_encounters(export["encounters"]), "encounter"
        )
        .select("patient", "code")
        .distinct()
    )
    cases = (
        lookup_join(patient_conditions, living_patients, "patient")
        .groupBy(*group_keys, "code")
        .agg(F.count("*").alias("n_patients"))
    )
    populations = living_patients.groupBy(*group_keys).agg(
        F.count("*").alias("population")
    )
    return lookup_join(cases, populations, group_keys).withColumn(
        "prevalence", F.col("n_patients") / F.col("population")
    )


def comorbidity_pairs(
    spark: SparkSession, source_dir: str, min_patients: int = MIN_SHARED_PATIENTS
) -> DataFrame:
    """Return condition pairs that co-occur in at least ``min_patients`` patients, with their ``lift``."""
    patient_conditions = get_patient_conditions(Export(spark, source_dir)["conditions"])
    code_counts = patient_conditions.groupBy("item").count()
    n_patients = patient_conditions.select(
        F.count_distinct("owner").cast("double")
    ).scalar()
    pairs = (
        count_pairs(patient_conditions)
        .filter(F.col("n_both") >= min_patients)
        .toDF("code_a", "code_b", "n_both")
    )
    pairs = lookup_join(
        lookup_join(pairs, code_counts.toDF("code_a", "n_a"), "code_a"),
        code_counts.toDF("code_b", "n_b"),
        "code_b",
    )
    lift = F.col("n_both") * n_patients / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("code_a", "code_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def similar_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find up to five nearest neighbours by condition overlap for each patient with three or more conditions."""
    patient_conditions = get_patient_conditions(Export(spark, source_dir)["conditions"])
    return nearest_sets(
        patient_conditions, NUM_NEIGHBOURS, MIN_SIMILARITY, MIN_CONDITIONS
    ).withColumnRenamed("owner", "patient")
