"""Loaders for patients, organizations, providers, payers and insurance periods.

Each loader takes the same source directory, file name and graph directory as :func:`load_file`, and returns
the records read back from the graph. Stale links from earlier versions of a record remain in the graph but
are excluded from the result.
"""

from pyspark.sql import DataFrame, SparkSession

from caregraph.graph.model import Link, Node
from caregraph.graph.traversal import get_neighbourhood
from caregraph.loading.loader import clean_dataset, load_file


def load_patients(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load Patient nodes with their demographic and location nodes. Return one row per patient."""
    graph, _ = load_file(spark, "patients", source_dir, file_name, graph_dir)
    return get_neighbourhood(
        graph,
        Node.PATIENT,
        race=Link.HAS_RACE,
        ethnicity=Link.HAS_ETHNICITY,
        gender=Link.PATIENT_GENDER,
        address=Link.PATIENT_ADDRESS,
        city=Link.PATIENT_CITY,
    ).select("node.*", "race", "ethnicity", "gender", "address.address", "city")


def load_organizations(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load Organization nodes with their locations. Return one row per organization and address matching its street.

    ``state`` comes from the source file, because the graph only links states to cities.
    """
    graph, export = load_file(spark, "organizations", source_dir, file_name, graph_dir)
    source_df = (
        clean_dataset(export, "organizations")
        .selectExpr("id AS key", "address AS street", "state")
        .distinct()
    )
    return (
        get_neighbourhood(graph, Node.ORGANIZATION, city=Link.ORGANIZATION_CITY)
        .join(source_df, "key", "left")
        .join(graph.links(Link.ORGANIZATION_ADDRESS, "key"), "key")
        .filter("street IS NULL OR street = dst.address")
        .selectExpr("node.*", "dst.*", "city", "state")
        .select(
            "id", "zipcode", "address", *Node.ORGANIZATION.properties, "city", "state"
        )
    )


def load_providers(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load Provider nodes with their gender, locations and organization, if it exists. Return one row per provider.

    ``state`` comes from the source file, because the graph only links states to cities.
    """
    graph, export = load_file(spark, "providers", source_dir, file_name, graph_dir)
    providers_df = get_neighbourhood(
        graph,
        Node.PROVIDER,
        gender=Link.PROVIDER_GENDER,
        address=Link.PROVIDER_ADDRESS,
        city=Link.PROVIDER_CITY,
        organization=Link.BELONGS_TO,
    )
    states_df = (
        clean_dataset(export, "providers").selectExpr("id AS key", "state").distinct()
    )
    enriched_df = providers_df.join(states_df, "key", "left")
    return enriched_df.select(
        "node.*", "gender", "address.*", "city", "state", "organization"
    )


def load_payers(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load Payer nodes with their address, city and headquarters state. Return one row per payer."""
    graph, _ = load_file(spark, "payers", source_dir, file_name, graph_dir)
    links = {
        "address": Link.PAYER_ADDRESS,
        "city": Link.PAYER_CITY,
        "state": Link.IS_HEADQUARTERED_IN_STATE,
    }
    return get_neighbourhood(graph, Node.PAYER, **links).select(
        "node.*", "address.*", "city", "state"
    )


def load_payer_transitions(
    spark: SparkSession,
    source_dir: str,
    file_name: str | None = None,
    graph_dir: str | None = None,
) -> DataFrame:
    """Load insurance periods as bidirectional links between patients and payers. Return one row per pair."""
    graph, _ = load_file(spark, "payer_transitions", source_dir, file_name, graph_dir)
    return graph.links(Link.HAS_PAYER, "patient", "payer")
