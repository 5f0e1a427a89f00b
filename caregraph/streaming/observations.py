"""Streaming aggregation of observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.cleaning import clean_text
from caregraph.functions.numbers import parse_measurement
from caregraph.functions.text import upper_columns
from caregraph.functions.times import utc_date
from caregraph.streaming.copies import deduplicate_stream
from caregraph.streaming.job import StreamJob


class DailyObservations(StreamJob):
    """Maintains counts, min, max and mean of the deduplicated readings per UTC day, code and units.

    Spark's state store holds the seen readings and running aggregates; each micro-batch upserts the rows it changed.
    """

    inputs = ("observations",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = self._table(
            "days",
            "obs_day date, code, units",
            "n_readings bigint, n_numeric bigint, min_value double, max_value double, mean_value double",
        )

    def transform(self, observations: DataFrame) -> DataFrame:
        # A value can be pages of free text, so deduplicate on a hash of each reading to keep the state small.
        dedup_fields = F.struct(
            *upper_columns("patient", "encounter"),
            "code",
            "units",
            F.unix_micros("obs_time"),
            "obs_value"
        )
        readings = (
            observations.filter("obs_time IS NOT NULL AND code IS NOT NULL")
            .withColumns({"code": F.upper("code"), "units": clean_text("units")})
            .select(
                F.unhex(F.sha2(F.to_json(dedup_fields), 256)).alias("digest"),
                utc_date("obs_time").alias("obs_day"),
                "code",
                "units",
                parse_measurement(F.col("obs_value")).alias("value"),
            )
        )
        return (
            deduplicate_stream(readings, "digest")
            .groupBy(*self.days.keys)
            .agg(
                F.count("*").alias("n_readings"),
                F.count("value").alias("n_numeric"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                F.avg("value").alias("mean_value"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.put(batch_df)

    def result(self) -> DataFrame:
        return self.days.read()
