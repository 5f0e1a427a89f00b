"""The place hierarchy: addresses, cities, counties and states.

Places other than addresses are keyed by name only. Cities with the same name therefore share one node with
multiple parents, and traversing up from a patient's city can reach more than one state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.graph.model import Link, Node
from caregraph.graph.store import Graph
from caregraph.graph.traversal import expand
from caregraph.loading.loader import DerivedGraph, Load
from caregraph.operators.joins import lookup_join
from caregraph.operators.reshape import union_all
from caregraph.sources.export import Export

PLACE_LINKS = (Link.ADDRESS_CITY, Link.CITY_COUNTY, Link.CITY_STATE, Link.COUNTY_STATE)


def get_place_links(graph: Graph) -> DataFrame:
    """Return all child-to-parent place links. ``n_parents`` counts the child's parents with that ``dst_label``."""

    def get_labeled_links(link: Link) -> DataFrame:
        src_expr = (
            "concat(src.address, '|', src.zipcode)"
            if link.source is Node.ADDRESS
            else "src"
        )
        return graph.links(link).selectExpr(
            f"'{link.source.label}' AS src_label",
            f"{src_expr} AS src",
            f"'{link.target.label}' AS dst_label",
            "dst",
        )

    links = union_all(map(get_labeled_links, PLACE_LINKS))
    group_keys = ["src_label", "src", "dst_label"]
    return lookup_join(
        links,
        links.groupBy(*group_keys).agg(F.count("*").alias("n_parents")),
        group_keys,
    )


def get_place_paths(graph: Graph) -> DataFrame:
    """Return all patient-city-county-state paths, with one row per city linked to the patient's address."""
    paths = graph.links(Link.PATIENT_CITY, "patient", "city")
    paths = expand(paths, graph, Link.PATIENT_ADDRESS, "patient", "address")
    paths = expand(paths, graph, Link.ADDRESS_CITY, "address", "address_city")
    paths = expand(paths, graph, Link.CITY_COUNTY, "city", "county")
    paths = expand(paths, graph, Link.COUNTY_STATE, "county", "state")
    return paths.select("patient", "city", "county", "state", "address_city")


def address_nodes(
    spark: SparkSession, source_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Write the Address nodes for all four party types, taking each property from the last load that provides it."""
    graph = Load.of_tables(Export(spark, source_dir), [Node.ADDRESS]).write(graph_dir)
    return graph.nodes(Node.ADDRESS).drop("matches_by_street")


def place_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`get_place_links` on the graph derived from an export."""
    return get_place_links(DerivedGraph(Export(spark, source_dir)))


def patient_place_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`get_place_paths` on the graph derived from an export."""
    return get_place_paths(DerivedGraph(Export(spark, source_dir)))
