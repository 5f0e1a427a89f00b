"""Retrieve all source records of an encounter.

The patient, claims and claim transactions are matched case-insensitively. Parties (organizations,
providers and payers) and clinical records require an exact match. All insurance periods with the
patient's lowercase id are included.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.text import matches_id, upper_columns
from caregraph.history.layout import (
    ENCOUNTER_TABLES,
    PARTY_COLUMNS,
    split_by_source_file,
)
from caregraph.operators.joins import semi_join, lookup_join, push_down_key_filter
from caregraph.operators.reshape import tagged_union, union_all, unpivot_groups
from caregraph.sources.export import Export
from caregraph.sources.records import clinical_events
from caregraph.workspace import materialize_in_memory


def get_encounter_records(
    export: Export, encounter_id: str, claim_id: str | None = None
) -> dict[str, DataFrame]:
    """Return an encounter's records from each of the 18 files. ``claim_id`` limits the transactions to one claim.

    Both ids are case-insensitive. Nothing is written to storage.
    """
    # Materializing tells Spark that these are tiny, so the other tables are filtered without a shuffle.
    encounter = materialize_in_memory(
        export["encounters"].filter(matches_id("id", encounter_id))
    )
    claims = materialize_in_memory(
        export["claims"].filter(matches_id("appointmentid", encounter_id))
    )
    selected_claims = (
        claims if claim_id is None else claims.filter(matches_id("id", claim_id))
    )

    def filter_by_expr(table: str, key_expr: Column, keys: DataFrame) -> DataFrame:
        return semi_join(
            export[table].withColumn("_match", key_expr), "_match", keys.distinct()
        ).drop("_match")

    def filter_by_key(table: str, column: str, keys: DataFrame) -> DataFrame:
        df = push_down_key_filter(export[table], column, keys)
        return semi_join(df, column, keys.distinct()).select(*df.columns)

    records = {
        "encounters": encounter,
        "claims": claims,
        "patients": filter_by_expr(
            "patients", F.upper("id"), encounter.select(F.upper("patient"))
        ),
        "claims_transactions": filter_by_expr(
            "claims_transactions",
            F.upper("claimid"),
            selected_claims.select(F.upper("id")),
        ),
        "payer_transitions": filter_by_key(
            "payer_transitions", "patient", encounter.select(F.lower("patient"))
        ),
    }
    for table, column in PARTY_COLUMNS.items():
        records[table] = filter_by_key(table, "id", encounter.select(column))
    for table in ENCOUNTER_TABLES:
        records[table] = filter_by_key(table, "encounter", encounter.select("id"))
    return split_by_source_file(records)


def _count_shared_records(export: Export) -> DataFrame:
    """Count the records that each encounter references.

    Many encounters share these records, so they are aggregated by join key first. Joining the raw rows
    would fan out to every combination of a patient's encounters and insurance periods.
    """
    keys_by_table = {
        table: export[table].select(F.col("id").alias("reference"))
        for table in PARTY_COLUMNS
    }
    keys_by_table["patients"] = export["patients"].select(
        *upper_columns(reference="id")
    )
    keys_by_table["payer_transitions"] = export["payer_transitions"].select(
        F.col("patient").alias("reference")
    )
    counts = (
        tagged_union(keys_by_table, "dataset")
        .groupBy("dataset", "reference")
        .agg(F.count("*").alias("n_records"))
    )

    foreign_keys = {
        **PARTY_COLUMNS,
        "patients": F.upper("patient"),
        "payer_transitions": F.lower("patient"),
    }
    references_df = unpivot_groups(
        export["encounters"]
        .select("id", "patient", *PARTY_COLUMNS.values())
        .distinct(),
        upper_columns(encounter="id"),
        [(F.lit(table), foreign_key) for table, foreign_key in foreign_keys.items()],
        ["dataset", "reference"],
    )
    return lookup_join(references_df, counts, ["dataset", "reference"]).drop(
        "reference"
    )


def _count_clinical_records(export: Export) -> DataFrame:
    encounters_df = export["encounters"].selectExpr(
        "id AS encounter", "'encounters' AS dataset"
    )
    records_df = (
        clinical_events(export).select("encounter", "dataset").union(encounters_df)
    )
    counts = records_df.groupBy("encounter", "dataset").agg(
        F.count("*").alias("n_records")
    )
    matched_counts = counts.join(
        encounters_df.select("encounter").distinct(), "encounter", "left_semi"
    )
    return matched_counts.withColumn("encounter", F.upper("encounter"))


def _count_billing_records(export: Export) -> DataFrame:
    transaction_counts = (
        export["claims_transactions"].groupBy(*upper_columns(claim="claimid")).count()
    )
    counts = (
        export["claims"]
        .groupBy(*upper_columns(claim="id", encounter="appointmentid"))
        .agg(F.count("*").alias("n_copies"))
        .join(transaction_counts, "claim", "left")
        .groupBy("encounter")
        .agg(
            F.sum("n_copies").alias("claims"),
            F.sum("count").alias("claims_transactions"),
        )
        .join(export.ids("encounters").toDF("encounter"), "encounter", "left_semi")
    )
    return counts.unpivot(
        "encounter", ["claims", "claims_transactions"], "dataset", "n_records"
    ).dropna()


def encounter_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the records that :func:`get_encounter_records` returns per encounter and file, omitting zero counts."""
    export = Export(spark, source_dir)
    return union_all(
        [
            _count_clinical_records(export),
            _count_billing_records(export),
            _count_shared_records(export),
        ]
    )
