"""Join-based graph traversal. Node columns hold node keys, in the same format that links use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.graph.model import Link, Node
from caregraph.graph.store import Graph
from caregraph.operators.joins import lookup_join
from caregraph.operators.reshape import union_all


def expand(
    df: DataFrame,
    graph: Graph,
    link: Link,
    start_col: str,
    end_col: str,
    optional: bool = False,
    reverse: bool = False,
) -> DataFrame:
    """Traverse ``link`` from the nodes in ``start_col`` and add the nodes reached as ``end_col``.

    Returns one row per matching link. Rows without a match are dropped, or kept with a null ``end_col``
    if ``optional`` is set. ``reverse`` traverses from the link's target to its source.
    """
    links_df = (
        graph.links(link, end_col, start_col)
        if reverse
        else graph.links(link, start_col, end_col)
    )
    return lookup_join(
        df,
        links_df.select(start_col, end_col),
        start_col,
        "left" if optional else "inner",
    )


def get_node_structs(
    graph: Graph, node: Node, key_col: str, struct_col: str
) -> DataFrame:
    """Return each node of a label with its key in ``key_col`` and a struct of all its columns in ``struct_col``."""
    return graph.nodes(node).selectExpr(
        f"{node.key_from()} AS {key_col}",
        f"struct({', '.join(node.columns)}) AS {struct_col}",
    )


def resolve_nodes(df: DataFrame, graph: Graph, node: Node, column: str) -> DataFrame:
    """Replace the node keys in ``column`` with the full node structs."""
    joined_df = lookup_join(
        df, get_node_structs(graph, node, column, "_node"), column, "left"
    )
    return joined_df.withColumn(column, F.col("_node")).select(*df.columns)


def path(source: Column, link: Link, target: Column) -> Column:
    """Build a single-hop struct of ``source``, ``type`` and ``target``, or null if the target is null."""
    hop = F.struct(
        source.alias("source"),
        F.lit(link.rel_type).alias("type"),
        target.alias("target"),
    )
    return F.when(target.isNotNull(), hop)


def get_neighbourhood(graph: Graph, node: Node, **hops: Link) -> DataFrame:
    """Return each node's ``key`` and ``node`` struct, plus the endpoint of its current link for each hop.

    The label must own every hop, which guarantees one row per node however often it has been updated.
    An endpoint is null if the record has no reference or the reference could not be linked. The links of
    all hops share a single shuffle. If :meth:`~Graph.is_fully_linked` is true, the links are not read at
    all, and a dangling reference is only detected when it is looked up.
    """
    if any(link.owner is not node or link.names_several for link in hops.values()):
        raise ValueError(
            f"a {node.label} may have several current links of these types; use expand"
        )
    node_struct = f"struct({', '.join(node.columns)}) AS node"
    records = graph.records(node).selectExpr(
        "id AS key", node_struct, *(link.pointer for link in hops.values())
    )
    if graph.is_fully_linked(node):
        return records.toDF("key", "node", *hops)
    links_df = union_all(
        graph.links(link).selectExpr(
            f"{link.naming_end} AS key", f"{link.named_end} AS {name}"
        )
        for name, link in hops.items()
    )
    adjacency_df = links_df.groupBy("key").agg(
        *(F.expr(f"collect_list({name}) AS {name}") for name in hops)
    )
    endpoints = (
        f"if(array_contains({name}, {hop.pointer}), {hop.pointer}, NULL) AS {name}"
        for name, hop in hops.items()
    )
    return records.join(adjacency_df, "key", "left").selectExpr(
        "key", "node", *endpoints
    )


def collect_reachable_nodes(
    graph: Graph, first_link: Link, *next_links: Link, start: str, name: str
) -> DataFrame:
    """For each ``start`` node, collect the nodes reached through a chain of links into the sorted array ``name``.

    Intended for chains that end in a low-cardinality label, such as places or codes.
    """
    pairs = graph.links(first_link, start, name)
    for link in next_links:
        pairs = expand(
            pairs.withColumnRenamed(name, "_via"), graph, link, "_via", name
        ).drop("_via")
    return pairs.groupBy(start).agg(F.sort_array(F.collect_set(name)).alias(name))
