"""Welcome messages shown to patients after login."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.phrases import known, listing, phrase
from caregraph.functions.times import utc_date
from caregraph.operators.joins import lookup_join
from caregraph.portal.chat import starter_questions
from caregraph.portal.encounters import latest_encounters
from caregraph.portal.login import patient_login_lookup


def welcome_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the patient's latest encounters and starter questions, one per line, for each successful login."""
    encounter_line = listing(
        phrase("Encounter ", F.col("encounter")),
        phrase("on ", utc_date("start_time")),
        phrase("at ", known("org_name")),
        phrase("treated by ", known("provider_name")),
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("recency", encounter_line.alias("line")))
    )["line"]
    overviews = (
        latest_encounters(spark, source_dir)
        .groupBy("patient")
        .agg(
            sorted_lines.alias("lines"),
            F.min_by("encounter", "recency").alias("latest"),
        )
    )
    logins = patient_login_lookup(spark, source_dir).filter(
        F.col("outcome") == "matched"
    )
    return lookup_join(logins, overviews, "patient", "left").select(
        "message_id",
        "patient",
        "display_name",
        F.concat_ws("\n", "lines").alias("latest_encounters"),
        F.concat_ws("\n", starter_questions(F.col("latest"))).alias(
            "starter_questions"
        ),
    )
