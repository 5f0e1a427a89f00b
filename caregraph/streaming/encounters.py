"""Streaming jobs for encounters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.deliveries.lines import ENCOUNTER_FILE, parse_lines, get_rejected_lines
from caregraph.functions.cleaning import clean, clean_text
from caregraph.functions.text import join_sorted, upper_columns
from caregraph.operators.joins import semi_join
from caregraph.operators.merge import Upsert, identity_mapping
from caregraph.portal.encounters import get_latest_encounters
from caregraph.streaming.job import StreamJob
from caregraph.workspace import run_concurrently


class EncounterIngestor(StreamJob):
    """Upserts Encounter nodes and their links to known ``providers`` from delivered CSV lines.

    Each node stores the delivery and line number it came from, so a late-arriving older line cannot overwrite
    it. Links are append-only. Malformed lines and lines without an ID are quarantined.
    """

    inputs = ("export_lines",)
    lookups = ("providers",)

    def __init__(self, spark: SparkSession, folder: str, providers: DataFrame):
        super().__init__(spark, folder)
        self._provider_ids = providers.select(F.upper("id"))
        self.nodes = self._table(
            "encounters",
            "id",
            """delivery bigint, line_no bigint, start_time timestamp, stop_time timestamp,
            base_encounter_cost double, total_claim_cost double, payer_coverage double""",
        )
        self.provider_links = self._table("provider_links", "id, provider")
        self.quarantine = self._table(
            "quarantine", "delivery bigint, line_no bigint", "line_text, verdict"
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_lines(lines, ENCOUNTER_FILE)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        encounters = clean(batch_df.filter(F.col("verdict") == "ok"))
        order_columns = ["delivery", "line_no"]
        node_upsert = Upsert(
            encounters, identity_mapping(*self.nodes.columns), order_columns
        )
        links = semi_join(
            encounters.select("id", "provider").distinct(),
            "provider",
            self._provider_ids,
        )
        batch_df.persist()
        try:
            run_concurrently(
                self.spark,
                lambda: self.nodes.upsert(node_upsert, newer_by=order_columns),
                lambda: self.provider_links.put(links),
                lambda: self.quarantine.put(get_rejected_lines(batch_df).distinct()),
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        providers = (
            self.provider_links.read()
            .groupBy("id")
            .agg(F.collect_list("provider").alias("providers"))
        )
        return (
            self.nodes.read()
            .join(providers, "id", "left")
            .select(
                "id",
                F.col("delivery").alias("last_delivery"),
                "start_time",
                "stop_time",
                "total_claim_cost",
                join_sorted("providers").alias("provider_ids"),
            )
        )


class LatestEncounters(StreamJob):
    """Maintains the three most recent encounters for each patient.

    The stored rows are the only state needed: an encounter that leaves the top three can never re-enter it.
    """

    inputs = ("encounters",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.latest = self._table(
            "latest",
            "patient, recency int",
            "encounter, start_time timestamp, encounterclass",
        )

    def transform(self, encounters: DataFrame) -> DataFrame:
        return encounters.filter(
            "patient IS NOT NULL AND start_time IS NOT NULL"
        ).select(
            *upper_columns("patient", encounter="id"),
            "start_time",
            clean_text("encounterclass").alias("encounterclass"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self.latest.read_keys(batch_df.select("patient"))
        self.latest.put(
            get_latest_encounters(
                stored_df.select(*batch_df.columns).union(batch_df).distinct()
            )
        )

    def result(self) -> DataFrame:
        return self.latest.read()
