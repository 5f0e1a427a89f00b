"""Encounter costs aggregated by patient and by payer."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregraph.functions.cleaning import MISSING_TEXT, clean_number, clean_text
from caregraph.functions.numbers import to_cents
from caregraph.functions.text import upper_columns
from caregraph.functions.times import utc_year
from caregraph.operators.joins import lookup_join
from caregraph.operators.reshape import union_all
from caregraph.sources.export import Export
from caregraph.sources.records import deduplicate_encounters


def _amount_columns() -> list[Column]:
    return [
        to_cents("total_claim_cost").alias("billed_cents"),
        to_cents("payer_coverage").alias("covered_cents"),
    ]


def _sum_columns(*names: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]


def yearly_patient_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum billed, covered, out-of-pocket and cumulative out-of-pocket costs per registered patient and UTC year."""
    export = Export(spark, source_dir)
    encounters = deduplicate_encounters(
        export["encounters"].filter(F.col("start_time").isNotNull()),
        utc_year("start_time").alias("cost_year"),
        F.isnull("total_claim_cost").alias("is_unpriced"),
        *_amount_columns(),
    )
    yearly_costs = encounters.groupBy("patient", "cost_year").agg(
        F.count("*").alias("n_encounters"),
        F.count_if("is_unpriced").alias("n_unpriced"),
        *_sum_columns("billed_cents", "covered_cents"),
        F.sum(
            F.greatest(F.col("billed_cents") - F.col("covered_cents"), F.lit(0))
        ).alias("own_cents"),
    )
    # Aggregation leaves one row per patient and year, so the join and window are not affected by skew.
    registered = yearly_costs.join(
        export.ids("patients").toDF("patient"), "patient", "left_semi"
    )
    running_total = F.sum("own_cents").over(
        Window.partitionBy("patient").orderBy("cost_year")
    )
    return registered.withColumn("own_to_date_cents", running_total)


def payer_spend_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up encounters, distinct patients and spend by payer, year and class, with subtotals and a grand total.

    ``depth`` is the number of dimensions a row is grouped by, from 0 (grand total) to 3.
    """
    export = Export(spark, source_dir)
    dimensions = ["payer", "spend_year", "encounterclass"]
    encounters = deduplicate_encounters(
        export["encounters"],
        *upper_columns(billed_payer="payer"),
        clean_number(utc_year("start_time")).alias("spend_year"),
        clean_text("encounterclass").alias("encounterclass"),
        *_amount_columns(),
    )
    payers = export.ids("payers").selectExpr("id AS billed_payer", "id AS payer")
    per_patient = (
        lookup_join(encounters, payers, "billed_payer", "left")
        .fillna({"payer": MISSING_TEXT})
        .groupBy(*dimensions, "patient")
        .agg(
            F.count("*").alias("n_encounters"),
            *_sum_columns("billed_cents", "covered_cents"),
        )
    )
    agg_exprs = [
        *_sum_columns("n_encounters"),
        F.count_distinct("patient").alias("n_patients"),
        *_sum_columns("billed_cents", "covered_cents"),
    ]
    subtotals = per_patient.groupingSets(
        [dimensions, dimensions[:2], dimensions[:1]], *dimensions
    ).agg(*agg_exprs)
    totals = union_all([subtotals, per_patient.agg(*agg_exprs)])
    depth = sum(F.col(dimension).isNotNull().cast("int") for dimension in dimensions)
    return totals.select(depth.alias("depth"), "*")
