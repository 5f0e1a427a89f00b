"""Encounter lists shown in the patient portal."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregraph.functions.text import upper_columns
from caregraph.operators.joins import semi_join, lookup_join
from caregraph.operators.ordered import with_row_number
from caregraph.operators.ranking import top_k
from caregraph.operators.reshape import union_all
from caregraph.sources.export import Export
from caregraph.sources.records import (
    deduplicate_encounters,
    filter_by_patient,
    party_names,
)
from caregraph.workspace import MAX_IN_MEMORY_ROWS, materialize_in_memory

MAX_RECENT_ENCOUNTERS = 3


def get_latest_encounters(
    encounters: DataFrame, count: int = MAX_RECENT_ENCOUNTERS
) -> DataFrame:
    """Return each patient's latest distinct encounters, ranked in ``recency``. Null start times sort last."""
    return top_k(
        encounters,
        ["patient"],
        [F.desc_nulls_last("start_time"), "encounter"],
        count,
        "recency",
    )


def latest_encounters(
    spark: SparkSession, source_dir: str, patient_id: str | None = None
) -> DataFrame:
    """Return the three encounters shown after login, with organization and provider, for one or all patients."""
    export = Export(spark, source_dir)
    encounters = deduplicate_encounters(
        filter_by_patient(export["encounters"], patient_id),
        "start_time",
        *upper_columns("organization", "provider"),
    )
    latest = get_latest_encounters(encounters).join(
        export.ids("patients").toDF("patient"), "patient", "left_semi"
    )
    organizations = party_names(export, "organizations").toDF(
        "organization", "org_name"
    )
    providers = party_names(export, "providers").toDF("provider", "provider_name")
    latest = lookup_join(
        lookup_join(latest, organizations, "organization", "left"),
        providers,
        "provider",
        "left",
    )
    return latest.select(
        "patient", "recency", "encounter", "start_time", "org_name", "provider_name"
    )


def patient_encounter_list(
    spark: SparkSession, source_dir: str, patient_id: str | None = None
) -> DataFrame:
    """Return all encounters for one or all patients, numbered chronologically in ``seq``, null start times last.

    A patient without encounters gets a single row with ``seq`` 0 and null encounter columns.
    """
    export = Export(spark, source_dir)
    patients = filter_by_patient(export.ids("patients").toDF("patient"), patient_id)
    encounters = deduplicate_encounters(
        filter_by_patient(export["encounters"], patient_id), "start_time", "stop_time"
    )
    order_by = [F.isnull("start_time"), "start_time", "encounter"]
    if (
        patient_id is not None
        and (encounters := materialize_in_memory(encounters)).count()
        <= MAX_IN_MEMORY_ROWS
    ):
        # Small enough for a single task, which avoids the checkpoint that distributed row numbering requires.
        row_number = F.row_number().over(
            Window.partitionBy("patient").orderBy(*order_by)
        )
        numbered = encounters.withColumn("seq", row_number.cast("bigint"))
    else:
        numbered = with_row_number(encounters, ["patient"], order_by, "seq")
    without_encounters = patients.join(
        encounters.select("patient").distinct(), "patient", "left_anti"
    )
    result = union_all(
        [
            semi_join(numbered, "patient", patients),
            without_encounters.withColumn("seq", F.lit(0)),
        ]
    )
    return result.select("patient", "seq", "encounter", "start_time", "stop_time")
