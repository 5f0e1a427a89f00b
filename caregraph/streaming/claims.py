"""Streaming jobs for claims and claim transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.billing.amounts import balance_cents, charged_cents
from caregraph.functions.cleaning import clean_text
from caregraph.functions.numbers import to_cents
from caregraph.functions.text import upper_columns
from caregraph.operators.joins import lookup_join
from caregraph.operators.reshape import tagged_union, union_all
from caregraph.streaming.copies import deduplicate_stream
from caregraph.streaming.job import StreamJob
from caregraph.workspace import materialized, run_concurrently


class ClaimLinker(StreamJob):
    """Writes each claim's HAS_CLAIM link once its encounter has arrived, however late that is.

    Pending claims are kept in a queryable table and deleted from it once linked. A stream-stream join would
    have to keep every claim in state indefinitely, with all claims of an encounter in a single task.
    """

    inputs = ("claims", "encounters")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.encounters = self._table(
            "encounters", "encounter", "patient, encounter_start timestamp"
        )
        self.has_claim = self._table(
            "has_claim", "claim", "encounter, patient, encounter_start timestamp"
        )
        self.waiting = self._table("waiting_claims", "encounter, claim")
        self.unreferenced = self._table("unreferenced_claims", "claim")

    def transform(self, claims: DataFrame, encounters: DataFrame) -> DataFrame:
        claims = claims.selectExpr(
            "upper(id) AS claim", "upper(appointmentid) AS encounter"
        )
        encounters = encounters.select(
            *upper_columns("patient", encounter="id"), "start_time"
        )
        return union_all(
            [claims, encounters.withColumnRenamed("start_time", "encounter_start")]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_encounters = batch_df.filter(F.isnull("claim")).distinct()
        new_claims = (
            batch_df.filter(F.col("claim").isNotNull())
            .select("claim", "encounter")
            .distinct()
        )
        run_concurrently(
            self.spark,
            lambda: self.encounters.put(new_encounters),
            lambda: self.unreferenced.put(new_claims.filter(F.isnull("encounter"))),
        )

        # Only encounters in this batch can resolve a pending claim, so other pending claims are skipped.
        resolved = self.waiting.read_keys(
            new_encounters.select("encounter")
        ).withColumn("was_waiting", F.lit(True))
        candidates = union_all(
            [resolved, new_claims.dropna().withColumn("was_waiting", F.lit(False))]
        )
        claims = candidates.groupBy("claim", "encounter").agg(
            F.bool_or("was_waiting").alias("was_waiting")
        )
        encounters = self.encounters.read_keys(batch_df.select("encounter")).withColumn(
            "is_linked", F.lit(True)
        )
        joined_df = lookup_join(claims, encounters, "encounter", "left").fillna(
            {"is_linked": False}
        )

        # Commit the links before deleting the pending claims, so a failure between the writes loses no data.
        with materialized(joined_df) as claims:
            linked = claims.filter("is_linked")
            unlinked = claims.filter("NOT is_linked")
            self.has_claim.put(linked)
            self.waiting.put(unlinked, remove=linked.filter("was_waiting"))

    def result(self) -> DataFrame:
        tables = {
            "linked": self.has_claim,
            "waiting": self.waiting,
            "no_reference": self.unreferenced,
        }
        claims = tagged_union(
            {state: table.read() for state, table in tables.items()}, "link_state"
        )
        return claims.select(
            "claim", "encounter", "link_state", "patient", "encounter_start"
        )


class PatientBalances(StreamJob):
    """Maintains each patient's account balance, applying every transaction exactly once.

    Spark's state store holds the seen IDs and running totals; each micro-batch upserts the accounts it changed.
    """

    inputs = ("claims_transactions",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accounts = self._table(
            "accounts",
            "patient",
            """n_transactions bigint, charged_cents bigint, paid_cents bigint, adjusted_cents bigint,
            balance_cents bigint, last_booking timestamp""",
        )

    def transform(self, transactions: DataFrame) -> DataFrame:
        amounts = {
            "charged_cents": charged_cents(),
            "paid_cents": to_cents("payments"),
            "adjusted_cents": to_cents("adjustments"),
            "balance_cents": balance_cents(),
        }
        ledger_entries = transactions.withColumns(
            {"patient": clean_text("patientid"), **amounts}
        )
        return (
            deduplicate_stream(
                ledger_entries.select("id", "patient", "fromdate", *amounts), "id"
            )
            .groupBy("patient")
            .agg(
                F.count("*").alias("n_transactions"),
                *(F.sum(name).alias(name) for name in amounts),
                F.max("fromdate").alias("last_booking"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.accounts.put(batch_df)

    def result(self) -> DataFrame:
        return self.accounts.read()
