"""Lineage of charges transferred between payers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.operators.chains import find_roots
from caregraph.operators.joins import lookup_join
from caregraph.sources.export import Export


def trace_transfers(transactions: DataFrame) -> DataFrame:
    """Trace each transferred charge to its origin, with the ``hops`` to it and whether it has a CHARGE transaction.

    If a charge has multiple parents, the smallest parent id is used. A cyclic chain has no origin.
    """
    charges = transactions.filter(F.col("chargeid").isNotNull())
    parents = (
        charges.filter("upper(tx_type) = 'TRANSFERIN' AND transferoutid IS NOT NULL")
        .groupBy(F.col("chargeid").alias("node"))
        .agg(F.min("transferoutid").alias("parent"))
    )
    charged_ids = (
        charges.filter("upper(tx_type) = 'CHARGE'")
        .selectExpr("chargeid AS root", "true AS is_charged")
        .distinct()
    )
    return lookup_join(find_roots(parents), charged_ids, "root", "left").selectExpr(
        "node AS chargeid",
        "root AS origin_chargeid",
        "hops",
        "is_charged IS NOT NULL AS origin_found",
    )


def charge_transfer_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`trace_transfers` on an export's claim transactions."""
    return trace_transfers(Export(spark, source_dir)["claims_transactions"])
