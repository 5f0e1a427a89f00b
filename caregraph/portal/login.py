"""Patient login by first and last name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.text import capitalize, is_alphabetic, upper_columns
from caregraph.operators.joins import lookup_join
from caregraph.sources.export import Export


def find_patients(patients: DataFrame, first_name: str, last_name: str) -> DataFrame:
    """Return the patients whose first and last names match exactly, ignoring case."""
    return patients.filter(
        (F.upper("first_name") == F.upper(F.lit(first_name)))
        & (F.upper("last_name") == F.upper(F.lit(last_name)))
    )


def resolve_logins(attempts: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the ``outcome`` of each login attempt: missing, invalid, no_match, matched or ambiguous.

    Names must contain only letters and are never trimmed. A patient is returned only if the match is unique.
    """
    first = F.col("first_name")
    last = F.col("last_name")
    n_matches = F.col("n_matches")
    name_keys = upper_columns(first="first_name", last="last_name")
    name_counts = patients.groupBy(*name_keys).agg(
        F.count("*").alias("n_matches"), F.min(F.upper("id")).alias("patient")
    )

    is_missing = (F.coalesce(first, F.lit("")) == "") | (
        F.coalesce(last, F.lit("")) == ""
    )
    is_valid = is_alphabetic(first) & is_alphabetic(last)
    outcome = (
        F.when(is_missing, "missing")
        .when(~is_valid, "invalid")
        .when(n_matches == 0, "no_match")
        .when(n_matches == 1, "matched")
        .otherwise("ambiguous")
    )
    distinct_attempts = attempts.select(
        "message_id", first, last, *name_keys
    ).distinct()
    return (
        lookup_join(distinct_attempts, name_counts, ["first", "last"], "left")
        .withColumn("n_matches", F.coalesce(F.when(is_valid, n_matches), F.lit(0)))
        .select(
            "message_id",
            outcome.alias("outcome"),
            n_matches,
            F.when(n_matches == 1, F.col("patient")).alias("patient"),
            F.when(
                n_matches == 1, F.concat_ws(" ", capitalize(first), capitalize(last))
            ).alias("display_name"),
        )
    )


def patient_login_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`resolve_logins` for every login in the chat log."""
    export = Export(spark, source_dir)
    return resolve_logins(
        export["chat_messages"].filter(F.col("sender") == "login"), export["patients"]
    )
