"""Loaders for the ten clinical files.

Each takes the same source directory, file name and graph directory as :func:`load_file`, and returns the
records read back from the graph. No encounter link is created for a record whose encounter is not in the graph.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.graph.model import Link, Node
from caregraph.graph.store import Graph
from caregraph.loading.loader import load_file
from caregraph.loading.records import (
    with_linked_flag,
    read_keyed_nodes,
    incoming_neighbors,
    outgoing_neighbors,
    with_list_columns,
)
from caregraph.operators.joins import lookup_join


def _with_numeric_code(df: DataFrame) -> DataFrame:
    return df.withColumn("code", F.col("code").cast("bigint"))


def _links_with_descriptions(graph: Graph, link: Link) -> DataFrame:
    joined = lookup_join(
        graph.links(link, "encounter", "code"), graph.nodes(link.target), "code"
    )
    return joined.select("encounter", "code", "description", *link.properties)


def load_conditions(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load conditions as dated links from encounters to SNOMEDCT codes. Returns one row per link."""
    graph, _ = load_file(spark, "conditions", source_dir, file_name, graph_dir)
    return _with_numeric_code(graph.links(Link.RECORDED_CONDITION, "encounter", "code"))


def load_observations(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load the LOINC dictionary and one link per encounter and code, with its value. Returns one row per link."""
    graph, _ = load_file(spark, "observations", source_dir, file_name, graph_dir)
    return _links_with_descriptions(graph, Link.RECORDED_OBSERVATION)


def load_supplies(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load supplies as links from encounters to SNOMEDCT codes, with quantity and date. Returns one row per link."""
    graph, _ = load_file(spark, "supplies", source_dir, file_name, graph_dir)
    return _with_numeric_code(graph.links(Link.USED_SUPPLY, "encounter", "code"))


def load_immunizations(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load the CVX dictionary and links from encounters to vaccines, with time and cost. Returns one row per link."""
    graph, _ = load_file(spark, "immunizations", source_dir, file_name, graph_dir)
    return _with_numeric_code(
        _links_with_descriptions(graph, Link.ADMINISTERED_IMMUNIZATION)
    )


def load_procedures(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load Procedure nodes, linked to encounter, code and reasons. Returns one row per node.

    Rows missing a start or stop have an incomplete key and are written to the graph's rejects.
    """
    graph, _ = load_file(spark, "procedures", source_dir, file_name, graph_dir)
    reasons = outgoing_neighbors(graph, Link.IS_REASON_FOR_PROCEDURE, "bigint")
    procedures = with_list_columns(
        read_keyed_nodes(graph, Node.PROCEDURE), reason_codes=reasons
    )
    return with_linked_flag(procedures, graph, Link.PERFORMED_PROCEDURE).drop("key")


def load_devices(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load Device nodes, linked to encounter and code. Returns one row per node."""
    graph, _ = load_file(spark, "devices", source_dir, file_name, graph_dir)
    return with_linked_flag(
        read_keyed_nodes(graph, Node.DEVICE), graph, Link.USED_DEVICE
    ).drop("key")


def load_medications(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load Medication nodes, linked to encounter, drug, reasons and payer. Returns one row per node.

    ``payer_coverage`` is a property of the payer link, so it is null if the payer does not exist.
    """
    graph, _ = load_file(spark, "medications", source_dir, file_name, graph_dir)
    coverage = graph.links(Link.COVERED_BY_PAYER, "key").drop("dst")
    reasons = outgoing_neighbors(graph, Link.IS_REASON_FOR_PRESCRIPTION, "bigint")
    medications = with_list_columns(
        read_keyed_nodes(graph, Node.MEDICATION).join(coverage, "key", "left"),
        reason_codes=reasons,
    )
    return with_linked_flag(medications, graph, Link.PRESCRIBED_MEDICINE).drop("key")


def load_allergies(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load Allergy nodes with their reactions, routing each code to the dictionary for its code system.

    Returns one row per node. Rows missing a start have an incomplete key and are written to the graph's rejects.
    """
    graph, _ = load_file(spark, "allergies", source_dir, file_name, graph_dir)
    reactions = graph.links(Link.HAS_REACTION_CODE).selectExpr(
        "src AS key",
        "CAST(dst AS bigint) AS place",
        "concat(dst, ':', severity) AS item",
    )
    allergies = with_list_columns(
        read_keyed_nodes(graph, Node.ALLERGY), reactions=reactions
    )
    return with_linked_flag(allergies, graph, Link.RECORDED_ALLERGY).drop("key")


def load_imaging_studies(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load one ImagingStudy node per study, with the links of all its images. Returns one row per node."""
    graph, _ = load_file(spark, "imaging_studies", source_dir, file_name, graph_dir)
    return with_list_columns(
        read_keyed_nodes(graph, Node.IMAGING_STUDY),
        procedure_codes=outgoing_neighbors(
            graph, Link.IMAGING_PROCEDURE_CODE, "bigint"
        ),
        bodysite_codes=outgoing_neighbors(graph, Link.HAS_BODYSITE_CODE, "bigint"),
        modality_codes=outgoing_neighbors(graph, Link.HAS_MODALITY_CODE),
        sop_codes=outgoing_neighbors(graph, Link.HAS_SOP_CODE),
        encounter_ids=incoming_neighbors(graph, Link.PERFORMED_IMAGING_STUDY),
    ).drop("key")


def load_careplans(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load Careplan nodes, linked to encounter, plan code and reasons. Returns one row per node.

    A corrected record overwrites the dates and adds links, but never removes existing links.
    """
    graph, _ = load_file(spark, "careplans", source_dir, file_name, graph_dir)
    return with_list_columns(
        read_keyed_nodes(graph, Node.CAREPLAN),
        plan_codes=outgoing_neighbors(graph, Link.HAS_CAREPLAN_CODE, "bigint"),
        reason_codes=outgoing_neighbors(graph, Link.IS_REASON_FOR_CAREPLAN, "bigint"),
        encounter_ids=incoming_neighbors(graph, Link.IMPLEMENTED_CAREPLAN),
    ).drop("key")
