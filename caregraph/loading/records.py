"""Read loaded nodes back as flat records. All helpers use the ``key`` column to identify a node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.graph.model import Link, Node
from caregraph.graph.store import Graph


def read_keyed_nodes(graph: Graph, node: Node) -> DataFrame:
    """Read the nodes of one label, with ``key`` as the first column."""
    return graph.nodes(node).selectExpr(f"{node.key_from()} AS key", "*")


def with_linked_flag(nodes_df: DataFrame, graph: Graph, link: Link) -> DataFrame:
    """Add a ``linked`` flag indicating whether the node has an incoming link of the given type."""
    linked_keys_df = (
        graph.links(link, dst="key")
        .select("key", F.lit(True).alias("linked"))
        .distinct()
    )
    return nodes_df.join(linked_keys_df, "key", "left").fillna({"linked": False})


def outgoing_neighbors(
    graph: Graph, link: Link, sort_type: str = "string"
) -> DataFrame:
    """Return each node's outgoing neighbors for :func:`with_list_columns`, with the sort key cast to ``sort_type``."""
    return graph.links(link).selectExpr(
        "src AS key", f"CAST(dst AS {sort_type}) AS place", "dst AS item"
    )


def incoming_neighbors(graph: Graph, link: Link) -> DataFrame:
    """Return each node's incoming neighbors for :func:`with_list_columns`."""
    return graph.links(link).selectExpr("dst AS key", "src AS place", "src AS item")


def with_list_columns(nodes_df: DataFrame, **list_dfs: DataFrame) -> DataFrame:
    """Add one column per list with the node's comma-separated ``item`` values sorted by ``place``, or '' if none."""
    for name, items_df in list_dfs.items():
        collected_df = items_df.groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct("place", "item")))["item"].alias(name)
        )
        nodes_df = nodes_df.join(collected_df, "key", "left").withColumn(
            name, F.concat_ws(",", name)
        )
    return nodes_df
