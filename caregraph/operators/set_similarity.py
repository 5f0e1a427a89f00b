"""Exact top-k Jaccard similarity search over sets, in two passes.

The first pass compares each set with a few candidates chosen by MinHash LSH. The k-th highest similarity is
a lower bound for all of the set's true nearest neighbours. This pass affects only the cost, never the result.

The second pass uses prefix filtering to find every set that reaches the bound. Items are sorted by ascending
frequency, and two sets are joined on their first two shared items, or on the only one. A set therefore only
probes the item pairs whose remaining suffix is long enough to reach its bound. For each such prefix key, the
indexed sets are grouped into classes by size and suffix length, and a set is only joined to the classes that
can reach its bound. The number of pairs within a class is still quadratic in the data size, so the join is
split into tiles, and most pairs are pruned without reading their items.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregraph.operators.joins import lookup_join, repartition_for_expansion
from caregraph.operators.ordered import with_row_number
from caregraph.operators.ranking import top_k
from caregraph.operators.reshape import with_column_no_inline, unpivot_groups
from caregraph.workspace import materialize

NUM_BANDS = 32
HASHES_PER_BAND = 8
SETS_PER_CELL = 24
SETS_PER_TILE = 512

_PREFIX_KEYS = ["opening", "item"]
_CLASS_KEYS = [*_PREFIX_KEYS, "size_band", "share_band"]


def nearest_sets(
    memberships: DataFrame,
    k: int,
    threshold: float,
    min_size: int = 1,
    bands: int = NUM_BANDS,
    cell_sets: int = SETS_PER_CELL,
) -> DataFrame:
    """Return the ``k`` most similar other owners per ``owner``, as ``neighbour``, ``place`` and ``similarity``.

    ``memberships`` has the columns ``owner`` and ``item``. Owners with fewer than ``min_size`` items are excluded,
    and a neighbour must share an item and reach ``threshold``. Ties are broken by ascending neighbour. ``bands``
    and ``cell_sets`` trade off the cost of the two passes and do not change the result.
    """
    owners = memberships.groupBy("owner").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    owners = materialize(owners.filter(F.size("items") >= min_size), "sets")

    # Deduplicate identical sets, using the smallest owner as the set id; k + 1 owners are enough for any top-k list.
    representatives = (
        top_k(owners, ["items"], ["owner"], k + 1)
        .groupBy("items")
        .agg(F.collect_list("owner").alias("owners"))
    )
    sets = materialize(
        representatives.withColumn("set", F.array_min("owners")), "distinct-sets"
    )

    approx_top_k = _top_k_neighbors(
        _symmetrize_pairs(
            _with_similarity(lsh_candidate_pairs(sets, bands, cell_sets)), threshold
        ),
        k,
    )
    bounds = approx_top_k.filter(F.col("place") == k).selectExpr(
        "set", "similarity AS bound", "other AS last"
    )
    bounded_sets = (
        _sort_items_by_frequency(sets)
        .join(bounds, "set", "left")
        .withColumn("bound", F.coalesce("bound", F.lit(threshold)))
    )
    scored_pairs = _with_similarity(
        _prune_candidate_pairs(materialize(bounded_sets, "bounded-sets"), threshold)
    )
    verified_pairs = scored_pairs.filter(_reaches_bound(F.col("similarity")))
    top_pairs = _top_k_neighbors(
        verified_pairs.selectExpr("one.set AS set", "other.set AS other", "similarity"),
        k,
    )
    similar_sets = lookup_join(
        top_pairs, sets.selectExpr("set AS other", "owners"), "other"
    ).select("set", "owners", "similarity")
    similar_sets = similar_sets.union(sets.select("set", "owners", F.lit(1.0)))

    rank_order = [F.desc("similarity"), "neighbour"]
    neighbours = similar_sets.select(
        "set", F.explode("owners").alias("neighbour"), "similarity"
    )
    top_neighbours = top_k(neighbours, ["set"], rank_order, k + 1)
    neighbours_by_items = top_neighbours.join(sets, "set").select(
        "items", "neighbour", "similarity"
    )
    owner_neighbours = (
        lookup_join(owners, neighbours_by_items, "items")
        .filter("owner <> neighbour")
        .drop("items")
    )
    return top_k(owner_neighbours, ["owner"], rank_order, k).select(
        "owner", "neighbour", "place", "similarity"
    )


def lsh_candidate_pairs(
    sets: DataFrame, bands: int = NUM_BANDS, cell_sets: int = SETS_PER_CELL
) -> DataFrame:
    """Return candidate pairs as structs ``one`` and ``other``, fewer than ``bands * cell_sets / 2`` per set.

    In each band, sets with the same MinHash form a bucket. Each bucket is sorted by additional MinHashes, so that
    sets with the longest common hash prefix are adjacent, then split into cells. Sets are paired within each cell.
    """
    minhashes = [
        f"array_min(transform(items, item -> hash(item, band, {seed})))"
        for seed in range(HASHES_PER_BAND)
    ]
    banded = repartition_for_expansion(sets, "set").selectExpr(
        "set", "items", f"explode(sequence(1, {bands})) AS band"
    )
    entries = banded.selectExpr(
        "*",
        f"{minhashes[0]} AS bucket",
        f"array({', '.join(minhashes[1:])}) AS further",
    )

    # Among sets with identical hashes, the smallest are the most similar to any other.
    order_by = ["further", F.size("items"), F.hash("set", "band"), "set"]
    numbered = with_row_number(
        materialize(entries, "bucket-entries"), ["band", "bucket"], order_by, "number"
    )
    cell_entries = numbered.withColumn(
        "cell", F.expr(f"xxhash64(band, bucket, (number - 1) div {cell_sets})")
    )
    set_struct = F.struct("set", "items", F.size("items").alias("size"))
    cells = (
        repartition_for_expansion(cell_entries, "cell")
        .groupBy("cell")
        .agg(F.collect_list(set_struct).alias("sets"))
    )
    exploded = cells.select("sets", F.posexplode("sets").alias("index", "one"))
    pairs = exploded.selectExpr(
        "sets", "one", "explode(sequence(0, index)) AS earlier", "index"
    ).filter("earlier < index")
    return pairs.selectExpr("one", "sets[earlier] AS other")


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's ``items`` by ascending frequency and add a bitmap ``signature`` in which each item flips one bit."""
    memberships = sets.select("set", F.explode("items").alias("item"))
    sorted_items = F.sort_array(F.collect_list(F.struct("count", "item")))["item"]
    signature = F.expr("bit_xor(shiftleft(1L, pmod(hash(item), 64)))")
    with_frequency = lookup_join(
        memberships, memberships.groupBy("item").count(), "item"
    )
    return with_frequency.groupBy("set").agg(
        sorted_items.alias("items"), signature.alias("signature")
    )


def prefix_join_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pair each set, as the struct ``one``, with the ``other`` sets in every class that may reach its ``bound``."""
    fields = ["set", "size", "most_shared", "signature"]
    probes = _explode_prefix_keys(sets, F.col("bound")).select(
        *_PREFIX_KEYS, F.struct(*fields, "bound", "last").alias("one")
    )
    bands = {
        "size_band": F.expr("floor(log(1.2, size))"),
        "share_band": F.expr("floor(12 * most_shared / size)"),
    }
    prefix_index = (
        _explode_prefix_keys(sets, F.lit(threshold))
        .withColumns(bands)
        .select(*_CLASS_KEYS, F.struct(*fields).alias("other"))
    )
    prefix_index = materialize(prefix_index, "meetings")

    # Combining the best value of each field gives an upper bound for every set in the class.
    best_case = F.expr(
        "struct(min(other.set) AS set, min(other.size) AS size, max(other.most_shared) AS most_shared)"
    )
    classes = prefix_index.groupBy(*_CLASS_KEYS).agg(
        best_case.alias("other"), F.count("*").alias("n_others")
    )
    max_overlap = F.least("one.most_shared", "other.most_shared")
    max_similarity = max_overlap / (
        F.col("one.size") + F.greatest("other.size", max_overlap) - max_overlap
    )
    class_probes = lookup_join(probes, classes, _PREFIX_KEYS).filter(
        _reaches_bound(max_similarity)
    )
    class_probes = class_probes.filter("n_others > 1 OR other.set <> one.set")
    return _tiled_join(materialize(class_probes.drop("other"), "visits"), prefix_index)


def _explode_prefix_keys(sets: DataFrame, min_similarity: Column) -> DataFrame:
    """Explode each set into its join keys: a first shared item, ``opening``, and a second shared ``item``.

    A key with ``opening`` equal to ``item`` covers sets that share only that item. ``most_shared`` is the
    maximum overlap of two sets that match on the key.
    """
    entries = repartition_for_expansion(sets, "set").selectExpr(
        "*", "size(items) AS size", "posexplode(items) AS (index, item)"
    )
    entries = entries.filter(F.expr("(size - index + 1) / size") >= min_similarity)
    entries = entries.withColumn("earlier", F.expr("explode(sequence(0, index))"))
    max_overlap = F.expr("if(earlier = index, 1, size - index + 1)")
    entries = entries.withColumns(
        {"opening": F.expr("items[earlier]"), "most_shared": max_overlap}
    )
    return entries.filter(F.expr("most_shared / size") >= min_similarity)


def _prune_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs in which ``other`` may reach the bound of ``one``, with the items of both sets."""
    # Each differing signature bit implies at least one item in the symmetric difference of the sets.
    signature_bound = F.expr(
        "(one.size + other.size - bit_count(one.signature ^ other.signature)) div 2"
    )
    max_overlap = F.least("one.most_shared", "other.most_shared", signature_bound)
    pairs = (
        prefix_join_pairs(sets, threshold)
        .filter(_reaches_bound(_jaccard(max_overlap)))
        .filter("one.set <> other.set")
    )
    pairs = pairs.selectExpr("one.set AS one_set", "other.set AS other_set").distinct()
    set_struct = F.struct(
        "set", "items", F.size("items").alias("size"), "bound", "last"
    )
    for side in ("one", "other"):
        pairs = lookup_join(
            pairs,
            sets.select(F.col("set").alias(f"{side}_set"), set_struct.alias(side)),
            f"{side}_set",
        )
    return pairs.select("one", "other")


def _tiled_join(class_probes: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Cross join ``one`` and ``other`` within each class, in tiles of about ``SETS_PER_TILE`` sets per side."""
    side_counts = {"n_rows": F.count("*"), "n_columns": F.max("n_others")}
    grids = class_probes.groupBy(*_CLASS_KEYS).agg(
        *(
            F.ceil(n_sets / SETS_PER_TILE).alias(name)
            for name, n_sets in side_counts.items()
        )
    )
    grids = materialize(grids, "grids")
    left = lookup_join(class_probes, grids, _CLASS_KEYS).selectExpr(
        *_CLASS_KEYS,
        "one",
        "pmod(hash(one.set), n_rows) AS row",
        "explode(sequence(0, n_columns - 1)) AS column",
    )
    right = lookup_join(prefix_index, grids, _CLASS_KEYS).selectExpr(
        *_CLASS_KEYS,
        "other",
        "pmod(hash(other.set), n_columns) AS column",
        "explode(sequence(0, n_rows - 1)) AS row",
    )
    tile_keys = [*_CLASS_KEYS, "row", "column"]
    return (
        repartition_for_expansion(left, *tile_keys)
        .join(repartition_for_expansion(right, *tile_keys), tile_keys)
        .select("one", "other")
    )


def _reaches_bound(similarity: Column) -> Column:
    """Check that ``other`` ranks no lower than the k-th candidate, ``last``, or reaches the threshold if there is none."""
    bound = F.col("one.bound")
    return (similarity >= bound) & (
        (similarity > bound) | F.expr("one.last IS NULL OR other.set <= one.last")
    )


def _jaccard(overlap: Column) -> Column:
    return overlap / (F.col("one.size") + F.col("other.size") - overlap)


def _with_similarity(pairs: DataFrame) -> DataFrame:
    with_overlap = with_column_no_inline(
        pairs, "shared", F.size(F.array_intersect("one.items", "other.items"))
    )
    return with_overlap.withColumn("similarity", _jaccard(F.col("shared")))


def _symmetrize_pairs(scored_pairs: DataFrame, threshold: float) -> DataFrame:
    """Emit each pair that reaches ``threshold`` in both directions, as ``set``, ``other`` and ``similarity``."""
    directions = [
        ("one.set", "other.set", "similarity"),
        ("other.set", "one.set", "similarity"),
    ]
    return unpivot_groups(
        scored_pairs.filter(F.col("similarity") >= threshold),
        [],
        directions,
        ["set", "other", "similarity"],
    )


def _top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    # Pairs may be duplicated. dense_rank gives duplicates the same rank and still applies the limit before the shuffle.
    rank = F.dense_rank().over(
        Window.partitionBy("set").orderBy(F.desc("similarity"), "other")
    )
    return pairs.withColumn("place", rank).filter(F.col("place") <= k).distinct()
