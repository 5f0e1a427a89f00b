"""Data loss caused by deduplicating links to one per relationship type and node pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.graph.model import Link
from caregraph.loading.loader import DerivedGraph, Load, clean_dataset
from caregraph.operators.joins import semi_join
from caregraph.operators.reshape import tagged_union
from caregraph.sources.export import Export
from caregraph.sources.tables import publish
from caregraph.workspace import new_scratch_path


def unmerged_observation_links(export: Export) -> DataFrame:
    """Return one link per reading, defined as a distinct time, value and units for an encounter and code."""
    observations = semi_join(
        clean_dataset(export, "observations"), "encounter", export.ids("encounters")
    )
    return observations.groupBy(
        "encounter", "code", "obs_time", "obs_value", "units"
    ).agg(F.count("*").alias("n_rows"), F.max("line_no").alias("last_line_no"))


def merged_observation_losses(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the unmerged links, and return each encounter and code with multiple readings.

    The graph keeps the last reading in file order. ``kept_is_latest`` shows whether it also has the latest timestamp.
    """
    links = unmerged_observation_links(Export(spark, source_dir))
    readings = publish(
        links, output_dir or new_scratch_path(spark, "unmerged-observations")
    )
    return (
        readings.groupBy("encounter", "code")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.count("*") - 1).alias("n_lost"),
            F.max_by("obs_value", "last_line_no").alias("kept_value"),
            F.max_by("obs_time", "last_line_no")
            .eqNullSafe(F.max("obs_time"))
            .alias("kept_is_latest"),
        )
        .filter(F.col("n_lost") > 0)
    )


def merged_link_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the link versions lost to merging, for each relationship type that has properties.

    Examples are earlier insurance periods and secondary roles. ``n_merged`` counts the links with conflicting
    property values in the source, and ``n_lost`` counts their discarded versions.
    """
    export = Export(spark, source_dir)
    links = [link for link in Link if link.properties]
    load = Load.of_tables(export, links)
    graph = DerivedGraph(export)
    version_counts = {
        link.rel_type: load.unmerged(link, graph)
        .groupBy("src", "dst")
        .count()
        .select("count")
        for link in links
    }
    return (
        tagged_union(version_counts, "rel_type")
        .groupBy("rel_type")
        .agg(
            F.count("*").alias("n_links"),
            F.count_if(F.col("count") > 1).alias("n_merged"),
            F.sum(F.col("count") - 1).alias("n_lost"),
        )
    )
