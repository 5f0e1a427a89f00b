"""Retrieve all source records of a patient.

Encounters, claims and transactions are matched case-insensitively on patient id. Parties and clinical
records are joined through the patient's encounters, and insurance periods on the lowercase patient id;
these keys require an exact match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.history.layout import (
    ENCOUNTER_TABLES,
    PARTY_COLUMNS,
    split_by_source_file,
)
from caregraph.operators.joins import semi_join, lookup_join, push_down_key_filter
from caregraph.operators.reshape import union_all
from caregraph.sources.export import Export
from caregraph.sources.records import filter_by_patient
from caregraph.sources.tables import publish
from caregraph.workspace import (
    materialize_in_memory,
    materialize,
    new_scratch_path,
    map_concurrently,
)

OWNER_COLUMN = "history_of"


def collect_patient_records(
    export: Export, patient_id: str | None = None
) -> dict[str, DataFrame]:
    """Return each source table's unmodified rows for one or all patients, with the patient id in ``history_of``.

    For a single patient, nothing is written to storage and key filters are pushed down to each scan.
    """
    patients = filter_by_patient(export["patients"], patient_id, "id")
    patient_ids = patients.select(F.upper("id"))

    def match_patients(df: DataFrame, patient_column: str) -> DataFrame:
        filtered_df = filter_by_patient(df, patient_id, patient_column)
        return semi_join(
            filtered_df.withColumn(OWNER_COLUMN, F.upper(patient_column)),
            OWNER_COLUMN,
            patient_ids,
        )

    def scan_table(table: str, column: str, keys: DataFrame) -> DataFrame:
        return (
            export[table]
            if patient_id is None
            else push_down_key_filter(export[table], column, keys.select(column))
        )

    encounters = match_patients(export["encounters"], "patient")
    records = {
        "patients": patients.withColumn(OWNER_COLUMN, F.upper("id")),
        "encounters": encounters,
        "claims": match_patients(export["claims"], "patientid"),
        "claims_transactions": match_patients(
            export["claims_transactions"], "patientid"
        ),
        "payer_transitions": match_patients(
            export["payer_transitions"].filter("patient = lower(patient)"), "patient"
        ),
    }
    visits = encounters.select(
        OWNER_COLUMN, F.col("id").alias("encounter"), *PARTY_COLUMNS.values()
    ).distinct()
    visits = (
        materialize(visits, "visits")
        if patient_id is None
        else materialize_in_memory(visits)
    )
    for table, column in PARTY_COLUMNS.items():
        party_keys = visits.select(OWNER_COLUMN, F.col(column).alias("id")).distinct()
        records[table] = lookup_join(
            party_keys, scan_table(table, "id", party_keys), "id"
        )
    for table in ENCOUNTER_TABLES:
        records[table] = lookup_join(
            scan_table(table, "encounter", visits),
            visits.select(OWNER_COLUMN, "encounter"),
            "encounter",
        )
    return {
        table: df.select(OWNER_COLUMN, *export[table].columns)
        for table, df in records.items()
    }


def get_patient_records(export: Export, patient_id: str) -> dict[str, DataFrame]:
    """Return a patient's records from each of the 18 files. The id is case-insensitive."""
    if patient_id is None:
        raise ValueError("a patient id is required")
    records = collect_patient_records(export, patient_id)
    return split_by_source_file(
        {table: df.drop(OWNER_COLUMN) for table, df in records.items()}
    )


def patient_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all patients' records, one folder per source file, and return record counts per patient and file."""
    export = Export(spark, source_dir)
    records = collect_patient_records(export)
    output_dir = output_dir or new_scratch_path(spark, "patient-history")

    def write_table(table: str) -> DataFrame:
        if table == "clinical_records":
            return publish(records[table], f"{output_dir}/{table}", ["dataset"]).select(
                OWNER_COLUMN, "dataset"
            )
        return publish(records[table], f"{output_dir}/{table}").select(
            OWNER_COLUMN, F.lit(table).alias("dataset")
        )

    written_df = union_all(map_concurrently(spark, write_table, records))
    return written_df.groupBy(F.col(OWNER_COLUMN).alias("patient"), "dataset").agg(
        F.count("*").alias("n_records")
    )
