"""Operators on time intervals, stored as epoch seconds in ``start`` (inclusive) and ``stop`` (exclusive)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.operators.joins import lookup_join
from caregraph.operators.ordered import (
    SLICE_ROWS,
    CombinableAggregate,
    max_of,
    ordered_groups,
)
from caregraph.workspace import materialize

MAX_DIRECT_JOIN_INTERVALS = 128

# Time is bucketed into blocks of 1, 16, 256, ... seconds. The largest blocks span about two thousand years.
_LEVEL_BITS = 4
_BITS_PER_LEVEL = 9


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int = 0,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` seconds apart.

    ``intervals`` has one row per key, ``start`` and ``stop``, with a ``weight``. The result has the same
    columns with weights summed, plus ``gap``: the seconds since the previous merged interval ended.
    """
    starts_new_interval = F.col("reach").isNull() | (
        F.col("start") > F.col("reach") + max_gap
    )
    with_running_bounds = (
        ordered_groups(intervals, keys, ["start", "stop"], slice_rows)
        .with_preceding(reach=max_of("stop"))
        .with_preceding(opened=max_of(F.when(starts_new_interval, F.col("start"))))
        .rows()
    )
    return (
        with_running_bounds.withColumn(
            "gap", F.when(starts_new_interval, F.col("start") - F.col("reach"))
        )
        .withColumn(
            "start",
            F.when(starts_new_interval, F.col("start")).otherwise(F.col("opened")),
        )
        .groupBy(*keys, "start")
        .agg(
            F.max("stop").alias("stop"),
            F.sum("weight").alias("weight"),
            F.max("gap").alias("gap"),
        )
    )


def with_covering_aggregates(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    max_direct_join_intervals: int = MAX_DIRECT_JOIN_INTERVALS,
    **aggregates: CombinableAggregate,
) -> DataFrame:
    """Add to each distinct row of ``points`` the aggregates over its key's intervals that contain its ``at``.

    Aggregates are null where no interval covers the point. Keys with few intervals use a direct join.
    For a hot key, that would compare every point with every interval. Its intervals are instead
    decomposed into aligned time blocks and pre-aggregated per block, and each point looks up the one
    block per level that contains it.
    """
    keys, points = list(keys), points.distinct()
    agg_exprs = [agg.aggregate(name).alias(name) for name, agg in aggregates.items()]
    valid_intervals = (
        intervals.filter(F.col("start") < F.col("stop"))
        .select(*keys, "start", "stop", *(agg.value for agg in aggregates.values()))
        .toDF(*keys, "start", "stop", *aggregates)
    )
    interval_counts = valid_intervals.groupBy(*keys).count()
    hot_keys = materialize(
        interval_counts.filter(F.col("count") > max_direct_join_intervals).select(
            *keys
        ),
        "crowded-keys",
    )

    covers_point = (F.col("start") <= F.col("at")) & (F.col("at") < F.col("stop"))
    direct_matches = lookup_join(
        points, lookup_join(valid_intervals, hot_keys, keys, "left_anti"), keys, "left"
    ).select(
        *points.columns,
        *(F.when(covers_point, F.col(name)).alias(name) for name in aggregates),
    )

    blocks = (
        _explode_levels(lookup_join(valid_intervals, hot_keys, keys, "left_semi"))
        .withColumn("_block", F.explode(_covering_blocks_at_level()))
        .groupBy(*keys, "_level", "_block")
        .agg(*agg_exprs)
    )
    probes = _explode_levels(
        lookup_join(points, hot_keys, keys, "left_semi")
    ).withColumn("_block", _block_index("at"))
    block_matches = lookup_join(probes, blocks, [*keys, "_level", "_block"]).select(
        *points.columns, *aggregates
    )
    return direct_matches.union(block_matches).groupBy(*points.columns).agg(*agg_exprs)


def _explode_levels(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_level", F.explode(F.sequence(F.lit(0), F.lit(_BITS_PER_LEVEL)))
    )


def _block_index(seconds: str, level: str = "_level") -> Column:
    return F.expr(f"shiftright({seconds}, ({level}) * {_LEVEL_BITS})")


def _covering_blocks_at_level() -> Column:
    """Return the blocks at ``_level`` that are contained in the interval but whose parent block is not."""

    def block_range(low: Column, high: Column) -> Column:
        return F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array())

    first = _block_index("start - 1") + 1
    end = _block_index("stop")
    parent_first = (_block_index("start - 1", "_level + 1") + 1) * 2**_LEVEL_BITS
    parent_end = _block_index("stop", "_level + 1") * 2**_LEVEL_BITS
    contains_parent = (F.col("_level") < _BITS_PER_LEVEL) & (parent_first < parent_end)
    boundary_blocks = F.concat(
        block_range(first, parent_first), block_range(parent_end, end)
    )
    return F.when(contains_parent, boundary_blocks).otherwise(block_range(first, end))
