"""Provider referral graph analytics: connected networks, shortest referral paths and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.text import upper_columns
from caregraph.operators.components import connected_components
from caregraph.operators.joins import semi_join, lookup_join
from caregraph.operators.pagerank import pagerank
from caregraph.operators.paths import shortest_paths
from caregraph.sources.export import Export
from caregraph.workspace import materialize


def build_referral_edges(export: Export) -> DataFrame:
    """Build ``src`` to ``dst`` referral edges between distinct known providers, with the claim count as ``weight``."""
    edges = (
        export["claims"]
        .select("id", *upper_columns(src="referringproviderid", dst="providerid"))
        .filter("src <> dst")
        .groupBy("src", "dst")
        .agg(F.count_distinct("id").alias("weight"))
    )
    providers = export.ids("providers")
    return materialize(
        semi_join(semi_join(edges, "src", providers), "dst", providers), "referrals"
    )


def _with_received_count(providers: DataFrame, edges: DataFrame) -> DataFrame:
    received_counts = edges.groupBy(F.col("dst").alias("provider")).agg(
        F.sum("weight").alias("n_received")
    )
    return providers.join(received_counts, "provider", "left").fillna({"n_received": 0})


def referral_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each provider's ``network``, labeled by its smallest id, and its provider and referral counts."""
    export = Export(spark, source_dir)
    edges = build_referral_edges(export)
    members = connected_components(
        export.ids("providers"), edges.select("src", "dst")
    ).toDF("provider", "network")
    network_sizes = (
        _with_received_count(members, edges)
        .groupBy("network")
        .agg(
            F.count("*").alias("n_providers"), F.sum("n_received").alias("n_referrals")
        )
    )
    return lookup_join(members, network_sizes, "network").select(
        "provider", "network", "n_providers", "n_referrals"
    )


def referral_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each provider's count of received referrals and PageRank ``score`` after 20 iterations."""
    export = Export(spark, source_dir)
    edges = build_referral_edges(export)
    scores = pagerank(export.ids("providers"), edges).withColumnRenamed(
        "node", "provider"
    )
    return _with_received_count(scores, edges).select("provider", "n_received", "score")


def referral_chains(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``provider`` reachable from an ``origin``, with the minimum ``hops`` and comma-separated ``path``."""
    paths = shortest_paths(origins, edges.select("src", "dst"))
    return paths.select(
        F.col("node").alias("provider"),
        "origin",
        "hops",
        F.array_join("path", ",").alias("path"),
    )


def referral_chains_from(export: Export, provider_id: str) -> DataFrame:
    """Return the :func:`referral_chains` from one provider. The id is case-insensitive; unknown ids yield no rows."""
    origin = export.ids("providers").filter(F.col("id") == F.upper(F.lit(provider_id)))
    return referral_chains(origin, build_referral_edges(export))


def referral_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the shortest path to each provider from its network's ``origin``, or null if it is unreachable.

    The origin is the provider with the highest out-degree, with ties broken by the smallest id.
    """
    export = Export(spark, source_dir)
    edges = build_referral_edges(export)
    members = connected_components(
        export.ids("providers"), edges.select("src", "dst")
    ).toDF("provider", "network")
    out_degrees = edges.groupBy(F.col("src").alias("provider")).agg(
        F.count("*").alias("n_referred")
    )
    top_referrer = F.min_by(
        "provider", F.struct(-F.coalesce("n_referred", F.lit(0)), "provider")
    ).alias("origin")
    origins = materialize(
        members.join(out_degrees, "provider", "left")
        .groupBy("network")
        .agg(top_referrer),
        "origins",
    )
    chains = referral_chains(origins.select("origin"), edges)
    return (
        lookup_join(members, origins, "network")
        .join(chains, ["provider", "origin"], "left")
        .drop("network")
    )
