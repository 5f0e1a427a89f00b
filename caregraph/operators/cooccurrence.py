"""Co-occurrence counts for pairs of items that share an owner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ITEMS_PER_CHUNK = 32


def count_pairs(owner_items: DataFrame) -> DataFrame:
    """Count the owners (``n_both``) of each pair ``item_a`` < ``item_b``, given rows of ``owner`` and ``item``.

    Intended for low-cardinality items. Each owner is first reduced to its item set, so its cost depends on
    the item cardinality rather than its row count. Identical sets are counted together, large sets are
    split into chunks that run in separate tasks, and pairs are partially aggregated before the shuffle.
    """
    item_sets = owner_items.groupBy("owner").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    chunks = (
        item_sets.select(
            "items",
            F.explode(
                F.sequence(F.lit(1), F.size("items"), F.lit(_ITEMS_PER_CHUNK))
            ).alias("first"),
        )
        .groupBy(F.slice("items", "first", F.size("items")).alias("items"))
        .agg(F.count("*").alias("n_owners"))
    )
    return (
        chunks.select(
            "*",
            F.posexplode(F.slice("items", 1, _ITEMS_PER_CHUNK)).alias(
                "index", "item_a"
            ),
        )
        .withColumn(
            "item_b", F.explode(F.slice("items", F.col("index") + 2, F.size("items")))
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("n_owners").alias("n_both"))
    )
