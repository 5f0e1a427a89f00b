"""Predict each patient's most likely next conditions using association rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregraph.clinical.conditions import get_patient_conditions
from caregraph.functions.times import utc_midnight
from caregraph.operators.cooccurrence import count_pairs
from caregraph.operators.joins import lookup_join, repartition_for_expansion
from caregraph.operators.ranking import top_k
from caregraph.operators.reshape import unpivot_groups
from caregraph.sources.export import Export
from caregraph.workspace import materialize

PREDICTION_START_DATE = date(2024, 1, 1)
MAX_RECOMMENDATIONS = 10

# Pseudo-count added to the antecedent's patient count when computing confidence, which discounts
# rules with low support.
_SHRINKAGE = 10

# Fixed-point scale: the score contribution of a rule with a confidence of 1.
_CONFIDENCE_SCALE = 10**12


def fit_association_rules(conditions_df: DataFrame) -> DataFrame:
    """Mine ``item`` -> ``code`` rules and their ``confidence`` from the output of :func:`get_patient_conditions`."""
    directions = [("item_a", "item_b"), ("item_b", "item_a")]
    pairs_df = unpivot_groups(
        count_pairs(conditions_df), ["n_both"], directions, ["item", "code"]
    )
    confidence = F.col("n_both") / (F.col("count") + _SHRINKAGE)
    return lookup_join(pairs_df, conditions_df.groupBy("item").count(), "item").select(
        "item", "code", confidence.alias("confidence")
    )


def recommend_conditions(
    conditions_df: DataFrame, rules_df: DataFrame, k: int = MAX_RECOMMENDATIONS
) -> DataFrame:
    """Return the top ``k`` new codes for each patient by total rule confidence, with the rank in ``place``.

    Each distinct set of known codes is scored once. Scores are summed and limited to the top ``k`` in the
    same task as the rule lookup, so the many low-scoring candidates are never shuffled.

    If the rules yield too few codes, the list is padded with the most frequent conditions. For a patient with
    n codes, at least ``k`` of the n + ``k`` most frequent ones are new, so no others need to be considered.
    """
    patients_df = conditions_df.groupBy("owner").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    itemsets_df = (
        patients_df.select("items")
        .distinct()
        .withColumn("set", F.monotonically_increasing_id())
    )
    itemsets_df = materialize(itemsets_df, "condition-sets")
    is_new = ~F.array_contains("items", F.col("code"))

    # Integer sums are order-independent, so ties do not depend on partitioning.
    rule_scores_df = rules_df.select(
        "item", "code", F.ceil(F.col("confidence") * _CONFIDENCE_SCALE).alias("points")
    )
    matched_df = lookup_join(
        repartition_for_expansion(itemsets_df, "set").withColumn(
            "item", F.explode("items")
        ),
        rule_scores_df,
        "item",
    ).filter(is_new)
    scored_df = matched_df.groupBy("set", "code").agg(F.sum("points").alias("score"))
    rule_based_df = top_k(
        scored_df, ["set"], [F.desc("score"), "code"], k, "rank"
    ).drop("score")

    # The unpartitioned window only sorts distinct condition codes, which do not grow with the number of patients.
    frequency_rank = k + F.row_number().over(Window.orderBy(F.desc("count"), "item"))
    ranked_df = (
        conditions_df.groupBy("item")
        .count()
        .select(F.col("item").alias("code"), frequency_rank.alias("rank"))
    )
    fallback_ranks = F.explode(F.sequence(F.lit(k + 1), F.size("items") + 2 * k))
    fallback_df = (
        lookup_join(itemsets_df.withColumn("rank", fallback_ranks), ranked_df, "rank")
        .filter(is_new)
        .drop("items")
    )

    candidates_df = (
        rule_based_df.unionByName(fallback_df)
        .groupBy("set", "code")
        .agg(F.min("rank").alias("rank"))
    )
    recommendations_df = top_k(candidates_df, ["set"], ["rank"], k).join(
        itemsets_df, "set"
    )
    return lookup_join(patients_df, recommendations_df, "items").selectExpr(
        "owner AS patient", "place", "code"
    )


def next_condition_suggestions(
    spark: SparkSession, source_dir: str, suggested_from: date = PREDICTION_START_DATE
) -> DataFrame:
    """Return ten suggestions per patient, trained only on conditions that started before ``suggested_from``."""
    conditions_df = Export(spark, source_dir)["conditions"].filter(
        F.col("start_time") < utc_midnight(suggested_from)
    )
    patient_conditions_df = materialize(
        get_patient_conditions(conditions_df), "known-conditions"
    )
    return recommend_conditions(
        patient_conditions_df,
        materialize(fit_association_rules(patient_conditions_df), "condition-rules"),
    )
