"""Base views of an export that are shared across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.functions.cleaning import clean_text
from caregraph.functions.text import matches_id, upper_columns
from caregraph.operators.joins import semi_join
from caregraph.operators.reshape import union_all
from caregraph.sources.export import Export
from caregraph.sources.schemas import CLINICAL_DATASETS

CLINICAL_FILES = ("observations", *CLINICAL_DATASETS)
_NAME_COLUMNS = {
    "organizations": "org_name",
    "providers": "provider_name",
    "payers": "payer_name",
}


def deduplicate_encounters(
    encounters_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per encounter, with uppercased ``encounter`` and ``patient`` IDs and the given columns.

    Rows that share an ID are duplicates, so deduplicating on just the selected columns is sufficient.
    """
    return encounters_df.select(
        *upper_columns(encounter="id", patient="patient"), *columns
    ).distinct()


def filter_by_patient(
    df: DataFrame, patient_id: str | None, column: str = "patient"
) -> DataFrame:
    """Filter to one patient, matching the ID case-insensitively. Return all rows if ``patient_id`` is ``None``."""
    return df if patient_id is None else df.filter(matches_id(column, patient_id))


def registered_encounters(
    export: Export, *columns: Column | str, patient_id: str | None = None
) -> DataFrame:
    """Return deduplicated encounters whose patient exists in ``patients``, optionally filtered to one patient."""
    encounters_df = deduplicate_encounters(
        filter_by_patient(export["encounters"], patient_id), *columns
    )
    return semi_join(encounters_df, "patient", export.ids("patients")).select(
        *encounters_df.columns
    )


def party_names(export: Export, table: str) -> DataFrame:
    """Return the cleaned ``id`` and ``name`` of each organization, provider or payer."""
    return export[table].select(
        *upper_columns("id"), clean_text(_NAME_COLUMNS[table]).alias("name")
    )


def clinical_events(export: Export) -> DataFrame:
    """Union all ten clinical files into a common schema, without normalizing IDs or text.

    ``event_time`` is the record's start time. ``code`` is a string; for imaging studies it is the procedure code.
    """
    common_columns = ["line_no", "patient", "encounter"]
    observations_df = export["observations"].selectExpr(
        "'observations' AS dataset",
        *common_columns,
        "obs_time AS event_time",
        "code",
        "description",
        "obs_value AS value",
        "units",
    )
    is_imaging = F.col("dataset") == "imaging_studies"
    imaging_description = F.concat_ws(
        " of ", "modality_description", "bodysite_description"
    )
    records_df = export["clinical_records"].select(
        "dataset",
        *common_columns,
        F.col("start_time").alias("event_time"),
        "stop_time",
        F.when(is_imaging, F.col("procedure_code"))
        .otherwise(F.col("code"))
        .cast("string")
        .alias("code"),
        F.when(is_imaging, imaging_description)
        .otherwise(F.col("description"))
        .alias("description"),
        F.coalesce("quantity", "dispenses").cast("string").alias("value"),
    )
    return union_all([records_df, observations_df])
