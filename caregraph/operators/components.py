"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
Each step is a per-node minimum and a join, so the neighbors of a high-degree node are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.operators.joins import lookup_join
from caregraph.operators.reshape import unpivot_groups
from caregraph.workspace import iterate_until_converged


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in it.

    ``nodes`` has one column and ``edges`` has two. Edges are treated as undirected.
    """
    endpoints = edges.toDF("one", "other")
    links = endpoints.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
    links = links.filter("high <> low").distinct()
    stars = iterate_until_converged(
        links,
        lambda previous: _small_star(_large_star(previous)),
        _is_star_forest,
        "components",
    )
    labeled = nodes.toDF("node").join(
        stars.selectExpr("high AS node", "low"), "node", "left"
    )
    return labeled.select("node", F.coalesce("low", "node").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbor, if it has one."""
    min_neighbors = (
        links.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(links, min_neighbors, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbors to the smallest of them."""
    min_neighbors = links.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(links, min_neighbors, "high")
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a lower neighbor has no other neighbors."""
    endpoints = unpivot_groups(
        links, [], [("high", F.lit(True)), ("low", F.lit(False))], ["node", "is_high"]
    )
    not_converged = F.bool_or("is_high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
