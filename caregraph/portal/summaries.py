"""Encounter summaries: one nested record with all data recorded during an encounter."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.cleaning import clean_text, upper_strings
from caregraph.functions.text import matches_id, join_sorted, upper_columns
from caregraph.operators.reshape import nest_children
from caregraph.sources.export import Export
from caregraph.sources.records import clinical_events, registered_encounters
from caregraph.sources.tables import publish
from caregraph.workspace import new_scratch_path

CODE_LISTS = {
    "condition_codes": "conditions",
    "observation_codes": "observations",
    "procedure_codes": "procedures",
    "medication_codes": "medications",
    "immunization_codes": "immunizations",
    "allergy_codes": "allergies",
    "device_codes": "devices",
    "supply_codes": "supplies",
    "careplan_codes": "careplans",
    "imaging_codes": "imaging_studies",
}


def _distinct_codes(dataset: str) -> Column:
    """Return the distinct codes in an encounter's records from the given dataset."""
    codes = F.expr(f"filter(records, record -> record.dataset = '{dataset}').code")
    return join_sorted(
        F.array_distinct(
            codes if dataset == "observations" else codes.cast("array<bigint>")
        )
    )


def _build_summaries(
    encounters: DataFrame, events: DataFrame, claims: DataFrame
) -> DataFrame:
    events = upper_strings(
        events.filter(F.col("encounter").isNotNull()).drop("line_no", "patient"),
        exclude=["dataset"],
    )
    claim_counts = claims.groupBy(*upper_columns(encounter="appointmentid")).agg(
        F.count_distinct("id").alias("n_claims")
    )
    return nest_children(
        encounters.join(claim_counts, "encounter", "left"),
        events,
        "encounter",
        "records",
    ).select(
        *encounters.columns,
        *(_distinct_codes(dataset).alias(name) for name, dataset in CODE_LISTS.items()),
        F.coalesce("n_claims", F.lit(0)).alias("n_claims"),
        "records",
    )


def _encounter_headers(export: Export, patient_id: str | None = None) -> DataFrame:
    encounter_class = clean_text("encounterclass").alias("encounterclass")
    return registered_encounters(
        export, "start_time", "stop_time", encounter_class, patient_id=patient_id
    )


def build_summary_records(export: Export) -> DataFrame:
    """Build one nested record per encounter of a registered patient.

    Each record contains the codes per clinical dataset, the claim count, and ``records``: the description,
    value and timestamps of every clinical row that references the encounter.
    """
    return _build_summaries(
        _encounter_headers(export), clinical_events(export), export["claims"]
    )


def get_encounter_summary(
    export: Export, patient_id: str, encounter_id: str
) -> DataFrame:
    """Return the summary of one encounter, or an empty DataFrame if it does not belong to the patient."""
    return _build_summaries(
        _encounter_headers(export, patient_id).filter(
            matches_id("encounter", encounter_id) & matches_id("patient", patient_id)
        ),
        clinical_events(export).filter(matches_id("encounter", encounter_id)),
        export["claims"].filter(matches_id("appointmentid", encounter_id)),
    )


def encounter_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the nested summary of every encounter, and return its code lists and claim count."""
    summaries = publish(
        build_summary_records(Export(spark, source_dir)),
        output_dir or new_scratch_path(spark, "encounter-summaries"),
    )
    return summaries.drop("records")
