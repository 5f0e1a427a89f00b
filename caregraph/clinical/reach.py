"""Patient and encounter counts per clinical code."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.text import upper_columns
from caregraph.sources.export import Export
from caregraph.sources.records import clinical_events

# A theta sketch with 2^14 entries is exact up to that cardinality and has a standard error of 0.8% above it.
# The estimate depends only on the set of distinct values, not on input order or duplicates.
HLL_PRECISION_BITS = 14

# Each task emits one sketch per code. Merge them in two stages so that no single task receives them all.
_NUM_MERGE_GROUPS = 64

_APPROX_COUNT_COLUMNS = {"approx_patients": "patient", "approx_encounters": "encounter"}


def _hll_sketch(column: str) -> Column:
    """Build a theta sketch of an ID column. IDs are hashed first because sketches ignore empty strings."""
    return F.theta_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(F.upper(column))),
        HLL_PRECISION_BITS,
    )


def compute_code_reach(events: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct patient and encounter counts per dataset and code."""
    partial_sketches = (
        events.filter(F.col("code").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % _NUM_MERGE_GROUPS)
        .groupBy("dataset", *upper_columns("code"), "merge_group")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                _hll_sketch(column).alias(name)
                for name, column in _APPROX_COUNT_COLUMNS.items()
            )
        )
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, HLL_PRECISION_BITS)).alias(name)
        for name in _APPROX_COUNT_COLUMNS
    )
    return partial_sketches.groupBy("dataset", "code").agg(
        F.sum("n_rows").alias("n_rows"), *estimates
    )


def approx_patients_per_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`compute_code_reach` on all ten clinical files of an export."""
    return compute_code_reach(clinical_events(Export(spark, source_dir)))
