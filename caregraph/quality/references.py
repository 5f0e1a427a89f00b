"""Referential integrity checks for dangling foreign keys and records linked to the wrong patient."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.text import upper_columns
from caregraph.operators.joins import lookup_join
from caregraph.operators.reshape import union_all, unpivot_groups
from caregraph.plans.visits import PAYER_ROLES, PROVIDER_ROLES
from caregraph.sources.export import Export
from caregraph.sources.records import clinical_events, deduplicate_encounters
from caregraph.sources.schemas import DATASETS
from caregraph.sources.tables import publish
from caregraph.workspace import materialize, new_scratch_path

# Foreign key columns that the loads build links from, each mapped to the table it references.
FOREIGN_KEYS = {
    "providers": {"organization": "organizations"},
    "encounters": {
        "patient": "patients",
        "organization": "organizations",
        "provider": "providers",
        "payer": "payers",
    },
    "claims": {
        "appointmentid": "encounters",
        **dict.fromkeys(PAYER_ROLES.values(), "payers"),
        **dict.fromkeys(PROVIDER_ROLES.values(), "providers"),
    },
    "claims_transactions": {"claimid": "claims"},
    "payer_transitions": {
        "patient": "patients",
        "payer": "payers",
        "secondary_payer": "payers",
    },
    "observations": {"encounter": "encounters"},
    "clinical_records": {"encounter": "encounters"},
    "medications": {"payer": "payers"},
}


def _unpivot_foreign_keys(export: Export) -> DataFrame:
    """Return one row per source row and foreign key column, with the raw ``value`` and its uppercase form as ``id``."""

    def lineage_columns(table: str) -> list[Column]:
        dataset = F.col("dataset") if table == "clinical_records" else F.lit(table)
        return [
            dataset.alias("dataset"),
            F.col(DATASETS[table].row_id).cast("string").alias("record_id"),
        ]

    references = union_all(
        unpivot_groups(
            export[table],
            lineage_columns(table),
            [
                (F.lit(column), F.lit(target), column)
                for column, target in targets.items()
            ],
            ["column_name", "target", "value"],
        )
        for table, targets in FOREIGN_KEYS.items()
    )
    return references.withColumn("id", F.upper("value"))


def dangling_references(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count null and dangling references per dataset and column, and write out each dangling reference.

    References are aggregated by value before validation, so only invalid rows are joined individually.
    """
    export = Export(spark, source_dir)
    references = _unpivot_foreign_keys(export)
    target_tables = sorted(
        {target for targets in FOREIGN_KEYS.values() for target in targets.values()}
    )
    known_ids = union_all(
        export.ids(table).selectExpr(f"'{table}' AS target", "id", "true AS is_known")
        for table in target_tables
    )
    value_counts = (
        references.groupBy("dataset", "column_name", "target", "id")
        .count()
        .join(known_ids, ["target", "id"], "left")
    )

    # Collapse each column's matched values into one row, so the result is small unless many ids are dangling.
    reference_counts = value_counts.groupBy(
        "dataset",
        "column_name",
        "target",
        "is_known",
        F.when(F.isnull("is_known"), F.col("id")).alias("id"),
    ).agg(F.sum("count").alias("count"))
    reference_counts = materialize(reference_counts, "reference-tally")

    missing_ids = reference_counts.filter(F.col("id").isNotNull()).select(
        "target", "id"
    )
    dangling = lookup_join(references, missing_ids, ["target", "id"], "left_semi")
    publish(
        dangling.select("dataset", "column_name", "value", "record_id"),
        output_dir or new_scratch_path(spark, "dangling"),
    )

    def count_rows_where(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("count")).otherwise(0))

    return reference_counts.groupBy("dataset", "column_name").agg(
        F.sum("count").alias("n_rows"),
        count_rows_where("id IS NULL AND is_known IS NULL").alias("n_null"),
        count_rows_where("id IS NOT NULL").alias("n_dangling"),
        F.count("id").alias("n_missing_ids"),
    )


def record_owner_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return records whose patient differs from their encounter's patient, which would be shown to the wrong person."""
    export = Export(spark, source_dir)
    encounter_patients = deduplicate_encounters(export["encounters"]).withColumnRenamed(
        "patient", "encounter_patient"
    )
    claims = export["claims"].select(
        F.lit("claims").alias("dataset"),
        *upper_columns(
            record_id="id", encounter="appointmentid", stated_patient="patientid"
        ),
    )
    events = clinical_events(export).select(
        "dataset",
        F.col("line_no").cast("string").alias("record_id"),
        *upper_columns("encounter", stated_patient="patient"),
    )
    conflicts = lookup_join(
        claims.union(events), encounter_patients, "encounter"
    ).filter("stated_patient <> encounter_patient")
    return conflicts.select(*claims.columns, "encounter_patient").distinct()
