"""List a graph's nodes and links and count them by type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.graph.model import NODE_TABLES, Link, Node
from caregraph.graph.store import Graph
from caregraph.loading.loader import Load
from caregraph.operators.reshape import union_all
from caregraph.plans import PLANS
from caregraph.sources.export import Export

_TO_JSON_TEMPLATE = "to_json({}, map('timeZone', 'UTC'))"


def _label_and_id_exprs(node: Node, key: str) -> tuple[str, str]:
    if node is Node.CODE:
        return f"{key}.code_system", f"{key}.code"
    return f"'{node.label}'", (
        _TO_JSON_TEMPLATE.format(key) if len(node.key) > 1 else key
    )


def _properties_json_expr(table: Node | Link) -> str:
    return _TO_JSON_TEMPLATE.format(f"struct({', '.join(table.properties)})")


def get_all_nodes(graph: Graph) -> DataFrame:
    """Return all nodes as ``node_label``, ``node_id`` and ``properties``, for export to graph tools.

    Properties and composite ids are serialized as JSON.
    """
    return union_all(
        graph.nodes(node)
        .selectExpr(
            *_label_and_id_exprs(node, node.key_from()), _properties_json_expr(node)
        )
        .toDF("node_label", "node_id", "properties")
        for node in NODE_TABLES
    )


def get_all_links(graph: Graph) -> DataFrame:
    """Return all links with their type, endpoints identified as in :func:`get_all_nodes`, and JSON ``properties``."""
    return union_all(
        graph.links(link)
        .selectExpr(
            f"'{link.rel_type}'",
            *_label_and_id_exprs(link.source, "src"),
            *_label_and_id_exprs(link.target, "dst"),
            _properties_json_expr(link),
        )
        .toDF("rel_type", "src_label", "src", "dst_label", "dst", "properties")
        for link in Link
    )


def count_nodes(graph: Graph) -> DataFrame:
    """Count nodes per label. Labels with no nodes are omitted."""
    return get_all_nodes(graph).groupBy("node_label").agg(F.count("*").alias("n_nodes"))


def count_links(graph: Graph) -> DataFrame:
    """Count links per source label, type and target label. Combinations with no links are omitted."""
    return (
        get_all_links(graph)
        .groupBy("src_label", "rel_type", "dst_label")
        .agg(F.count("*").alias("n_links"))
    )


def node_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all nodes of an export to a new graph and count them per label."""
    return count_nodes(Load.of_tables(Export(spark, source_dir), NODE_TABLES).write())


def relationship_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a full export into a new graph and count its links per source label, type and target label."""
    return count_links(Load.of_datasets(Export(spark, source_dir), PLANS).write())
