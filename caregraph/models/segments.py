"""Cluster patients into segments by healthcare utilization."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.numbers import to_cents
from caregraph.sources.export import Export
from caregraph.sources.records import deduplicate_encounters
from caregraph.workspace import materialize

NUM_SEGMENTS = 6
ACUTE_CLASSES = ("INPATIENT", "EMERGENCY")
_UTILIZATION_METRICS = ["n_encounters", "n_acute", "n_reasons", "cost_cents"]


def compute_utilization(export: Export) -> DataFrame:
    """Count each patient's encounters, acute encounters and distinct reasons, and sum their positive costs."""
    encounters_df = deduplicate_encounters(
        export["encounters"],
        "reasoncode",
        F.upper("encounterclass").isin(*ACUTE_CLASSES).alias("is_acute"),
        F.greatest(to_cents("total_claim_cost"), F.lit(0)).alias("cost_cents"),
    )
    utilization_df = encounters_df.groupBy("patient").agg(
        F.count("*").alias("n_encounters"),
        F.count_if("is_acute").alias("n_acute"),
        F.count_distinct("reasoncode").alias("n_reasons"),
        F.sum("cost_cents").alias("cost_cents"),
    )
    return (
        export.ids("patients")
        .toDF("patient")
        .join(utilization_df, "patient", "left")
        .fillna(0, _UTILIZATION_METRICS)
    )


def assign_segments(
    utilization_df: DataFrame, n_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add ``segment`` using k-means on the log-transformed, standardized metrics from :func:`compute_utilization`."""
    if utilization_df.isEmpty():
        return utilization_df.withColumn("segment", F.lit(0))
    features_df = utilization_df.withColumn(
        "logarithms", array_to_vector(F.array(*map(F.log1p, _UTILIZATION_METRICS)))
    )
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        KMeans(k=n_segments, predictionCol="segment", seed=1, tol=0.01, solver="row"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .select(*utilization_df.columns, "segment")
    )


def patient_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each patient's utilization metrics and assigned segment (0 to 5)."""
    return assign_segments(
        materialize(compute_utilization(Export(spark, source_dir)), "care-use")
    )
