"""Hub detection: nodes linked to the most encounters, which reveal placeholder codes and catch-all records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.graph.model import Link
from caregraph.loading.loader import clean_dataset
from caregraph.operators.ranking import top_k
from caregraph.operators.reshape import tagged_union, unpivot_groups
from caregraph.sources.export import Export

MAX_HUBS = 20

# The encounter column each link is built from, and the table in which a referenced party must exist to be linked.
_LINKED_COLUMNS = {
    Link.HAD_ENCOUNTER: "patient",
    Link.WAS_PROVIDER_FOR_ENCOUNTER: "provider",
    Link.WAS_ORGANIZATION_FOR_ENCOUNTER: "organization",
    Link.BILLED_TO: "payer",
    Link.HAS_ENCOUNTER_CLASS: "encounterclass",
    Link.HAS_ENCOUNTER_CODE: "code",
    Link.ENCOUNTER_DIAGNOSIS: "reasoncode",
}
_PARTY_TABLES = {
    Link.HAD_ENCOUNTER.rel_type: "patients",
    Link.WAS_PROVIDER_FOR_ENCOUNTER.rel_type: "providers",
    Link.WAS_ORGANIZATION_FOR_ENCOUNTER.rel_type: "organizations",
    Link.BILLED_TO.rel_type: "payers",
}


def encounter_degrees(export: Export) -> DataFrame:
    """Count the encounters linked to each ``node_id`` per ``rel_type``, as ``degree``."""
    encounters = (
        clean_dataset(export, "encounters")
        .select("id", *_LINKED_COLUMNS.values())
        .distinct()
    )
    endpoints = [
        (F.lit(link.rel_type), F.col(column).cast("string"))
        for link, column in _LINKED_COLUMNS.items()
    ]
    node_keys = ["rel_type", "node_id"]
    degrees = (
        unpivot_groups(encounters, [], endpoints, node_keys)
        .groupBy(*node_keys)
        .agg(F.count("*").alias("degree"))
    )
    party_ids = tagged_union(
        {rel_type: export.ids(table) for rel_type, table in _PARTY_TABLES.items()},
        "rel_type",
    )
    joined = degrees.join(
        party_ids.toDF(*node_keys).withColumn("exists", F.lit(True)), node_keys, "left"
    )
    return joined.filter(
        F.col("exists") | ~F.col("rel_type").isin(*_PARTY_TABLES)
    ).drop("exists")


def graph_hub_nodes(
    spark: SparkSession, source_dir: str, listed: int = MAX_HUBS
) -> DataFrame:
    """Return the highest-degree nodes per relationship type, with their share of all links of that type."""
    degrees = encounter_degrees(Export(spark, source_dir))
    totals_by_type = F.broadcast(
        degrees.groupBy("rel_type").agg(F.sum("degree").alias("n_links"))
    )
    hubs = top_k(degrees, ["rel_type"], [F.desc("degree"), "node_id"], listed).join(
        totals_by_type, "rel_type"
    )
    return hubs.selectExpr(
        "rel_type", "place", "node_id", "degree", "degree / n_links AS link_share"
    )
