"""Claim reports: reconciliation, receivables aging and top diagnoses per organization."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregraph.billing.amounts import balance_cents, outstanding_cents
from caregraph.functions.cleaning import MISSING_NUMBER, MISSING_TEXT, clean_text
from caregraph.functions.numbers import bucketize, to_cents
from caregraph.functions.text import upper_columns
from caregraph.functions.times import REPORT_DAY, utc_date
from caregraph.operators.joins import semi_join, lookup_join
from caregraph.operators.ranking import top_k
from caregraph.operators.reshape import columns_matching, unpivot_groups
from caregraph.plans.visits import PAYER_ROLES, parse_diagnoses
from caregraph.sources.export import Export
from caregraph.sources.schemas import DIAGNOSIS_COLUMN_PATTERN

AGING_LIMITS = (30, 60, 90)
TOP_N_DIAGNOSES = 5

# Suffix of the claim columns that describe each party's share.
_PARTY_COLUMN_SUFFIXES = {"PRIMARY": "1", "SECONDARY": "2", "PATIENT": "p"}


def claim_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each claim's stated outstanding amount with its transaction balance.

    ``verdict`` is ``agrees`` or ``differs``, or ``no_claim`` or ``no_transactions`` if one side is missing.
    """
    export = Export(spark, source_dir)
    stated = (
        export["claims"]
        .groupBy(*upper_columns(claim="id"))
        .agg(F.max(outstanding_cents()).alias("stated_cents"))
    )
    ledger = (
        export["claims_transactions"]
        .filter(F.col("claimid").isNotNull())
        .select("id", *upper_columns(claim="claimid"), balance_cents().alias("balance"))
        .distinct()
        .groupBy("claim")
        .agg(F.sum("balance").alias("ledger_cents"))
    )
    verdict = (
        F.when(F.isnull("stated_cents"), "no_claim")
        .when(F.isnull("ledger_cents"), "no_transactions")
        .when(F.col("stated_cents") == F.col("ledger_cents"), "agrees")
        .otherwise("differs")
    )
    return stated.join(ledger, "claim", "full").withColumn("verdict", verdict)


def _get_outstanding_balances(claims: DataFrame, day: date) -> DataFrame:
    party_columns = [
        (
            F.lit(party),
            F.upper(PAYER_ROLES.get(party, F.lit(None))),
            clean_text(f"status{suffix}"),
            f"outstanding{suffix}",
            F.coalesce(f"lastbilleddate{suffix}", "servicedate"),
        )
        for party, suffix in _PARTY_COLUMN_SUFFIXES.items()
    ]
    age_band = F.coalesce(
        bucketize(F.datediff(F.lit(day), utc_date("billed_at")), AGING_LIMITS),
        F.lit("undated"),
    )
    return (
        unpivot_groups(
            claims,
            ["id"],
            party_columns,
            ["party", "payer", "status", "amount", "billed_at"],
        )
        .filter("amount > 0 AND status <> 'CLOSED'")
        .select(
            "id",
            "party",
            "payer",
            age_band.alias("age_band"),
            to_cents("amount").alias("open_cents"),
        )
        .distinct()
    )


def receivables_aging(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Aggregate outstanding amounts by party, debtor and aging bucket as of ``day``.

    Age is measured in days from the last billed date, falling back to the service date.
    """
    export = Export(spark, source_dir)
    by_payer = (
        _get_outstanding_balances(export["claims"], day)
        .groupBy("party", "payer", "age_band")
        .agg(F.count("*").alias("n_claims"), F.sum("open_cents").alias("open_cents"))
    )
    payers = export.ids("payers").selectExpr("id AS payer", "id AS known_payer")
    debtor = F.when(F.col("party") == "PATIENT", "PATIENT").otherwise(
        F.coalesce("known_payer", F.lit(MISSING_TEXT))
    )
    return (
        by_payer.join(payers, "payer", "left")
        .groupBy("party", debtor.alias("debtor"), "age_band")
        .agg(
            F.sum("n_claims").alias("n_claims"), F.sum("open_cents").alias("open_cents")
        )
    )


def organization_top_diagnoses(
    spark: SparkSession, source_dir: str, listed: int = TOP_N_DIAGNOSES
) -> DataFrame:
    """Return each organization's top ``listed`` diagnoses by claim count, with their share of its claims."""
    export = Export(spark, source_dir)
    parsed = parse_diagnoses(export["claims"])
    codes = F.array_except(
        F.array(*columns_matching(parsed, DIAGNOSIS_COLUMN_PATTERN)),
        F.lit([MISSING_NUMBER, None]),
    )
    claims = parsed.select(
        "id", *upper_columns(encounter="appointmentid"), codes.alias("codes")
    ).distinct()
    encounter_orgs = (
        export["encounters"]
        .select(*upper_columns("organization", encounter="id"))
        .distinct()
    )

    # Append a null code to every claim so that the null group holds the organization's total claim count.
    counts = (
        lookup_join(claims, encounter_orgs, "encounter")
        .select(
            "organization",
            F.explode(F.array_append("codes", F.lit(None).cast("bigint"))).alias(
                "code"
            ),
        )
        .groupBy("organization", "code")
        .agg(F.count("*").alias("n_claims"))
    )
    total_first_order = [F.col("code").isNotNull(), F.desc("n_claims"), "code"]
    ranked = top_k(counts, ["organization"], total_first_order, listed + 1)
    share = F.col("n_claims") / F.max("n_claims").over(
        Window.partitionBy("organization")
    )
    top_diagnoses = ranked.withColumns(
        {"place": F.col("place") - 1, "claim_share": share}
    ).filter("place > 0")
    matched = semi_join(top_diagnoses, "organization", export.ids("organizations"))
    return matched.select("organization", "place", "code", "n_claims", "claim_share")
