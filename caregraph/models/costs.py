"""Estimate the cost of an encounter from the features known at booking time: its class and code.

The model is a lookup table of medians, which minimize absolute error and are robust to outliers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.times import utc_midnight
from caregraph.operators.joins import lookup_join
from caregraph.sources.export import Export
from caregraph.sources.tables import publish
from caregraph.workspace import new_scratch_path

PREDICTION_START_DATE = date(2024, 1, 1)

# Ordered from most to least specific. An estimate uses the first level that has enough examples.
_GROUPING_LEVELS = (["encounterclass", "code"], ["code"], ["encounterclass"])
MIN_EXAMPLES = 5


def fit_cost_model(encounters_df: DataFrame) -> DataFrame:
    """Compute the median ``typical_cost`` per grouping level and overall. Columns outside a row's level are null."""
    grouping_cols = _GROUPING_LEVELS[0]
    grouping_depth = sum((F.grouping(name) == 0).cast("int") for name in grouping_cols)
    medians_df = (
        encounters_df.filter(F.col("actual_cost").isNotNull())
        .groupingSets([*_GROUPING_LEVELS, []], *grouping_cols)
        .agg(
            F.percentile_approx("actual_cost", 0.5, accuracy=1000).alias(
                "typical_cost"
            ),
            F.count("*").alias("n_examples"),
            grouping_depth.alias("depth"),
        )
    )
    # Drop groups with a null key: sharing a missing value does not make encounters similar.
    has_non_null_keys = F.col("depth") == sum(
        F.col(name).isNotNull().cast("int") for name in grouping_cols
    )
    return medians_df.filter(
        has_non_null_keys
        & ((F.col("n_examples") >= MIN_EXAMPLES) | (F.col("depth") == 0))
    )


def estimate_costs(model_df: DataFrame, encounters_df: DataFrame) -> DataFrame:
    """Add ``estimated_cost``, which is never null or negative."""
    joined_df, cost_cols = encounters_df, []
    for level in _GROUPING_LEVELS:
        cost_cols.append(f"cost_by_{'_'.join(level)}")
        medians_df = model_df.filter(F.col("depth") == len(level)).select(
            *level, F.col("typical_cost").alias(cost_cols[-1])
        )
        joined_df = lookup_join(joined_df, medians_df, level, "left")
    overall_median = (
        model_df.filter(F.col("depth") == 0).select(F.max("typical_cost")).scalar()
    )
    estimate = F.greatest(F.coalesce(*cost_cols, overall_median), F.lit(0.0))
    return joined_df.select(*encounters_df.columns, estimate.alias("estimated_cost"))


def _prepare_encounters(encounters_df: DataFrame) -> DataFrame:
    return encounters_df.selectExpr(
        "upper(id) AS encounter",
        "upper(encounterclass) AS encounterclass",
        "code",
        "total_claim_cost AS actual_cost",
    ).distinct()


def encounter_cost_estimate(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    estimated_from: date = PREDICTION_START_DATE,
) -> DataFrame:
    """Train on encounters before ``estimated_from``, save the model, and estimate costs for all later encounters."""
    encounters_df = Export(spark, source_dir)["encounters"]
    is_training = F.col("start_time") < utc_midnight(estimated_from)
    train_df = _prepare_encounters(encounters_df.filter(is_training))
    scoring_df = _prepare_encounters(encounters_df.filter(~is_training))
    model_df = publish(
        fit_cost_model(train_df), model_dir or new_scratch_path(spark, "cost-model")
    )
    return estimate_costs(model_df, scoring_df).select(
        "encounter", "actual_cost", "estimated_cost"
    )
