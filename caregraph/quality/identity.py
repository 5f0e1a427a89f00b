"""Duplicate detection and entity resolution for patient registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.text import upper_columns
from caregraph.operators.components import connected_components
from caregraph.operators.edit_distance import find_similar_text_pairs
from caregraph.operators.joins import fan_out, lookup_join
from caregraph.operators.reshape import unpivot_groups
from caregraph.sources.export import Export
from caregraph.workspace import materialize

MAX_NAME_EDITS = 2
IDENTITY_DOCUMENT_COLUMNS = ("ssn", "drivers", "passport")


def find_similar_registrations(
    patients: DataFrame, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Return all pairs of patients with the same birthdate whose full names are within ``max_edits`` edits.

    Names are deduplicated before fuzzy matching. ``same_zip`` treats a zip code of 0 as missing.
    """
    registrations = patients.dropna(
        subset=["birthdate", "first_name", "last_name"]
    ).select(
        "birthdate",
        F.concat_ws(
            " ", F.trim(F.upper("first_name")), F.trim(F.upper("last_name"))
        ).alias("text"),
        F.upper("id").alias("patient"),
        F.nullifzero("zip").alias("zip"),
    )
    name_counts = registrations.groupBy("birthdate", "text").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "birthdate", "text AS text_a", "text AS text_b", "0 AS distance"
    )
    name_pairs = find_similar_text_pairs(
        name_counts.drop("count"), ["birthdate"], max_edits
    ).union(exact_matches)
    name_pairs = materialize(name_pairs, "name-pairs")

    def alias_side(side: str) -> DataFrame:
        return registrations.toDF("birthdate", f"text_{side}", side, f"zip_{side}")

    pairs = fan_out(
        lookup_join(alias_side("a"), name_pairs, ["birthdate", "text_a"]),
        alias_side("b"),
        ["birthdate", "text_b"],
    )
    return pairs.filter("distance > 0 OR a < b").select(
        F.least("a", "b").alias("patient_a"),
        F.greatest("a", "b").alias("patient_b"),
        "distance",
        F.coalesce(F.col("zip_a") == F.col("zip_b"), F.lit(False)).alias("same_zip"),
    )


def resolve_person_ids(patients: DataFrame) -> DataFrame:
    """Assign each patient a ``person``: the minimum id among patients connected by shared identity documents.

    Values without a digit from 1 to 9 are placeholders and are ignored. Patients sharing a document are linked
    to the one with the lowest id rather than pairwise, so there is at most one edge per document row.
    """
    document_fields = [
        (F.lit(column), F.upper(column)) for column in IDENTITY_DOCUMENT_COLUMNS
    ]
    documents = unpivot_groups(
        patients, upper_columns(patient="id"), document_fields, ["kind", "paper"]
    )
    documents = documents.filter(F.col("paper").rlike("[1-9]"))
    document_stats = documents.groupBy("kind", "paper").agg(
        F.min("patient").alias("first_holder"), F.count("*").alias("n_holders")
    )
    edges = lookup_join(
        documents, document_stats.filter("n_holders > 1"), ["kind", "paper"]
    ).select("patient", "first_holder")

    components = connected_components(patients.select(F.upper("id")), edges).toDF(
        "patient", "person"
    )
    component_sizes = components.groupBy("person").agg(
        F.count("*").alias("n_registrations")
    )
    return lookup_join(components, component_sizes, "person").select(
        "patient", "person", "n_registrations"
    )


def duplicate_patient_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`find_similar_registrations` on an export to find records that login by name would split or mix up."""
    return find_similar_registrations(Export(spark, source_dir)["patients"])


def patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`resolve_person_ids` on an export so that a single history can be shown per person."""
    return resolve_person_ids(Export(spark, source_dir)["patients"])
