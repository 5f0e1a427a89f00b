"""Per-patient event timelines and active care as of a given date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.cleaning import clean_text
from caregraph.functions.text import upper_columns
from caregraph.functions.times import REPORT_DAY, utc_midnight
from caregraph.operators.joins import semi_join
from caregraph.operators.ordered import max_of, with_row_number
from caregraph.sources.export import Export
from caregraph.sources.records import clinical_events

ONGOING_CARE_DATASETS = ("conditions", "medications", "careplans", "devices")


def is_alive(day: date) -> Column:
    """Return whether the patient's death date is null or on or after ``day``."""
    return F.isnull("deathdate") | (F.col("deathdate") >= day)


def patient_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each patient's distinct encounters, observations and clinical records, numbered by ``seq`` in time order.

    Events are attributed using their own ``patient`` column. ``gap_seconds`` is the time since the previous event.
    """
    export = Export(spark, source_dir)
    encounters = export["encounters"].selectExpr(
        "patient",
        "start_time AS event_time",
        "'encounters' AS dataset",
        "CAST(code AS string) AS code",
    )
    events = (
        encounters.union(clinical_events(export).select(*encounters.columns))
        .filter("patient IS NOT NULL AND event_time IS NOT NULL")
        .withColumns({"patient": F.upper("patient"), "code": clean_text("code")})
        .distinct()
    )
    sort_columns = ["event_time", "dataset", "code"]
    numbered_events = with_row_number(
        events, ["patient"], sort_columns, "seq", previous_time=max_of("event_time")
    )
    gap_seconds = F.unix_seconds("event_time") - F.unix_seconds("previous_time")
    return numbered_events.select(
        "patient", "seq", *sort_columns, gap_seconds.alias("gap_seconds")
    )


def active_care_list(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each living patient's active conditions, medications, care plans and devices at the start of ``day``.

    Rows with the same patient, dataset, code and start time form one episode, which takes its stop time from
    the row with the highest line number.
    """
    export = Export(spark, source_dir)
    as_of_time = utc_midnight(day)
    episodes = (
        export["clinical_records"]
        .filter(
            F.col("dataset").isin(*ONGOING_CARE_DATASETS)
            & F.col("code").isNotNull()
            & (F.col("start_time") <= as_of_time)
        )
        .groupBy(*upper_columns("patient"), "dataset", "code", "start_time")
        .agg(F.max_by("stop_time", "line_no").alias("stop_time"))
    )
    active_care = (
        episodes.filter(F.isnull("stop_time") | (F.col("stop_time") > as_of_time))
        .groupBy("patient", "dataset", "code")
        .agg(
            F.min("start_time").alias("active_since"),
            F.count("*").alias("n_episodes"),
            F.bool_or(F.isnull("stop_time")).alias("open_ended"),
        )
    )
    return semi_join(
        active_care,
        "patient",
        export["patients"].filter(is_alive(day)).select(F.upper("id")),
    )
