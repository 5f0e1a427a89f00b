"""Streaming sessionization of chat messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.text import upper_columns
from caregraph.operators.intervals import merge_intervals
from caregraph.streaming.job import StreamJob
from caregraph.workspace import materialized

SESSION_GAP_SECONDS = 30 * 60


class ChatSessionizer(StreamJob):
    """Groups each patient's questions into sessions (visits), split by more than 30 minutes of inactivity.

    New questions are merged with the patient's stored sessions, so a late one can extend a session or merge
    two. Spark's session windows would require a watermark for this and drop data that arrives too late.
    """

    inputs = ("chat_messages",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counted = self._table("counted_messages", "message_id bigint")
        self.visits = self._table(
            "visits",
            "patient, first_at timestamp",
            "last_at timestamp, n_messages bigint",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        questions = messages.filter(
            "sender = 'user' AND patient IS NOT NULL AND sent_at IS NOT NULL"
        )
        return questions.select("message_id", *upper_columns("patient"), "sent_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Counts are additive, so the tag prevents merging a batch twice if the job fails between the two writes.
        tag = f"batch{batch_id}"
        if self.visits.last_tag() != tag:
            self._merge(batch_df, tag)
        self.counted.put(batch_df.select("message_id").distinct())

    def result(self) -> DataFrame:
        return self.visits.read()

    def _merge(self, batch_df: DataFrame, tag: str) -> None:
        with (
            materialized(self._pieces(batch_df)) as intervals,
            materialized(
                self._as_visits(
                    merge_intervals(intervals, ["patient"], SESSION_GAP_SECONDS)
                )
            ) as new_visits,
        ):
            old_visits = self._as_visits(
                intervals.filter("n_stored > 0").withColumn("weight", F.col("n_stored"))
            )
            changed_visits = new_visits.join(
                old_visits, new_visits.columns, "left_anti"
            )
            obsolete_visits = old_visits.join(
                new_visits, list(self.visits.keys), "left_anti"
            )
            self.visits.put(changed_visits, remove=obsolete_visits, tag=tag)

    def _pieces(self, batch_df: DataFrame) -> DataFrame:
        """Return the new questions and their patients' stored visits as intervals, weighted by message count."""
        processed_ids = self.counted.read_keys(batch_df.select("message_id"))
        new_questions = batch_df.distinct().join(
            processed_ids, "message_id", "left_anti"
        )
        stored_visits = self.visits.read_keys(batch_df.select("patient"))
        return (
            stored_visits.selectExpr(*self.visits.columns, "n_messages AS n_stored")
            .union(
                new_questions.selectExpr("patient", "sent_at", "sent_at", "1L", "0L")
            )
            .groupBy(
                "patient",
                F.unix_seconds("first_at").alias("start"),
                F.unix_seconds("last_at").alias("stop"),
            )
            .agg(
                F.sum("n_messages").alias("weight"), F.sum("n_stored").alias("n_stored")
            )
        )

    def _as_visits(self, intervals: DataFrame) -> DataFrame:
        timestamps = (F.timestamp_seconds("start"), F.timestamp_seconds("stop"))
        return intervals.select("patient", *timestamps, "weight").toDF(
            *self.visits.columns
        )
