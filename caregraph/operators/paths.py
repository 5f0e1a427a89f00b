"""Shortest paths of any length, by breadth-first search."""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from caregraph.operators.joins import lookup_join
from caregraph.workspace import new_scratch_path


def shortest_paths(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return a shortest ``path`` and its ``hops`` from each ``origin`` to every reachable ``node``, including itself.

    ``origins`` has one column, and ``edges`` has two: source and destination. A path is an array of nodes.
    Ties between shortest paths are broken lexicographically.

    Each iteration expands only the frontier and writes the next frontier as a new partition; together the
    partitions form the visited set. Candidate paths to a node are partially aggregated before the shuffle, and
    the edges of a high-degree node are never collected. ``edges`` is read in every iteration, so it should be
    materialized.
    """
    spark = origins.sparkSession
    scratch_path = new_scratch_path(origins.sparkSession, "paths")
    edges = edges.toDF("node", "next").dropna()
    frontier = (
        origins.toDF("origin")
        .dropna()
        .distinct()
        .selectExpr("*", "origin AS node", "array(origin) AS path")
    )
    reader = spark.read.schema(f"{frontier.schema.toDDL()}, hops bigint")
    for hops in count():
        observation = Observation()
        frontier.observe(observation, F.count("*").alias("n_nodes")).write.parquet(
            f"{scratch_path}/hops={hops}"
        )
        visited = reader.parquet(scratch_path)
        if not observation.get["n_nodes"]:
            return visited.select("origin", "node", "hops", "path")
        frontier_edges = lookup_join(
            edges, visited.filter(F.col("hops") == hops), "node"
        )
        candidates = frontier_edges.groupBy("origin", F.col("next").alias("node")).agg(
            F.min("path").alias("path")
        )
        frontier = candidates.join(visited, ["origin", "node"], "left_anti")
        frontier = frontier.withColumn("path", F.array_append("path", F.col("node")))
