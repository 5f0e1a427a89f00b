"""Running totals over ordered groups of any size.

A window partitioned by patient sorts all rows of a catch-all patient in one task. Here large groups are
first cut into consecutive slices. Windows run inside the slices, and each slice is handed the total of
the slices before it. Row numbers, previous values and sweeps over time are all such running totals.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregraph.workspace import checkpoint

SLICE_ROWS = 1024
MAX_CUTS = 2**14 - 1

# A group in which fewer cuts fall is small enough to stay whole.
_MIN_SPLIT_POINTS = 3

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class CombinableAggregate:
    """An aggregate of ``value`` whose partial results can be put together with ``combine``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column | str) -> CombinableAggregate:
    """The sum of the non-null values."""
    return CombinableAggregate(
        value, F.sum, lambda first, second: F.coalesce(first + second, first, second)
    )


def max_of(value: Column | str) -> CombinableAggregate:
    """The greatest non-null value."""
    return CombinableAggregate(value, F.max, F.greatest)


def min_of(value: Column | str) -> CombinableAggregate:
    """The least non-null value."""
    return CombinableAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of rows as :func:`ordered_groups` prepares them."""

    _rows: DataFrame
    _keys: Sequence[str]
    is_sliced: bool

    def with_preceding(self, **totals: CombinableAggregate) -> "OrderedGroups":
        """Add a column per total, taken over the earlier rows of the group; null where there are none."""
        slice_key = [*self._keys, "_is_cut", "_slice"] if self.is_sliced else self._keys
        earlier_rows = (
            Window.partitionBy(*slice_key)
            .orderBy("_position")
            .rowsBetween(*_PRECEDING_FRAME)
        )
        within = {
            name: total.aggregate(total.value).over(earlier_rows)
            for name, total in totals.items()
        }
        rows = self._rows.withColumns(within)
        if self.is_sliced:
            combined = {
                name: total.combine(F.col(f"_carried.{name}"), F.col(name))
                for name, total in totals.items()
            }
            rows = rows.join(
                F.broadcast(self._carried(totals)), [*self._keys, "_slice"], "left"
            )
            rows = rows.withColumns(combined).drop("_carried")
        return replace(self, _rows=rows)

    def whole_and_sliced(self) -> list["OrderedGroups"]:
        """The groups that stay whole, apart from any others. Aggregating within those takes no further shuffle."""
        if not self.is_sliced:
            return [self]
        whole = OrderedGroups(
            self._rows.filter("NOT _is_cut"), self._keys, is_sliced=False
        )
        return [whole, replace(self, _rows=self._rows.filter("_is_cut"))]

    def rows(self) -> DataFrame:
        """The rows with the totals added so far."""
        return self._rows.drop("_position", "_is_cut", "_slice")

    def _carried(self, totals: Mapping[str, CombinableAggregate]) -> DataFrame:
        """For each slice the totals of the slices before it. There are fewer than two slices per cut."""
        earlier_slices = (
            Window.partitionBy(*self._keys)
            .orderBy("_slice")
            .rowsBetween(*_PRECEDING_FRAME)
        )
        return (
            self._rows.filter("_is_cut")
            .groupBy(*self._keys, "_slice")
            .agg(
                *(
                    total.aggregate(total.value).alias(name)
                    for name, total in totals.items()
                )
            )
            .withColumns(
                {
                    name: total.aggregate(name).over(earlier_slices)
                    for name, total in totals.items()
                }
            )
            .select(*self._keys, "_slice", F.struct(*totals).alias("_carried"))
        )


def ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_rows: int = SLICE_ROWS,
) -> OrderedGroups:
    """Prepare running totals per ``keys`` in ascending ``order`` (nulls first), which must leave no ties.

    Rows with a null key belong to no group and are left out.

    About one row in ``slice_rows``, picked by its hash, starts a new slice, so the cuts follow the data
    however it is bunched. Beyond ``MAX_CUTS`` cuts the slices grow instead, which bounds both broadcasts.
    """
    placed = rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys)).withColumn(
        "_position", F.struct(*order)
    )
    cuts = checkpoint(_sample_split_points(placed, keys, slice_rows))
    most_cuts = cuts.selectExpr("max(size(_cuts))").first()[0]
    if most_cuts is None:
        return OrderedGroups(placed, keys, is_sliced=False)

    sliced = placed.join(F.broadcast(cuts), list(keys), "left")
    sliced = sliced.selectExpr("*", "_cuts IS NOT NULL AS _is_cut", "0 AS _slice")

    # A row's slice is the number of cuts at or before it, found by binary search.
    for step in (2**bit for bit in reversed(range(most_cuts.bit_length()))):
        advance = f"if(get(_cuts, _slice + {step - 1}) <= _position, {step}, 0)"
        sliced = sliced.withColumn("_slice", F.expr(f"_slice + {advance}"))
    return OrderedGroups(sliced.drop("_cuts"), keys, is_sliced=True)


def unsliced_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> OrderedGroups:
    """:func:`ordered_groups` for groups that are known to be small. It runs no job of its own."""
    placed = rows.dropna(subset=list(keys)).withColumn("_position", F.struct(*order))
    return OrderedGroups(placed, keys, is_sliced=False)


def _sample_split_points(
    placed: DataFrame, keys: Sequence[str], slice_rows: int
) -> DataFrame:
    """Per large group the sorted array ``_cuts``. The picked rows compete for ``MAX_CUTS`` seats by their hash."""
    place = ", ".join([*keys, "_position"])
    return (
        placed.selectExpr(
            f"xxhash64({place}) AS fingerprint", f"struct({place}) AS cut"
        )
        .filter(f"fingerprint % {slice_rows} = 0")
        .groupBy(F.expr(f"pmod(fingerprint div {slice_rows}, {MAX_CUTS})"))
        .agg(F.expr("min_by(cut, fingerprint) AS cut"))
        .select("cut.*")
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(_position)) AS _cuts"))
        .filter(f"size(_cuts) >= {_MIN_SPLIT_POINTS}")
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    **totals: CombinableAggregate,
) -> DataFrame:
    """Number each group's rows from 1 in the column ``name``, adding any further preceding ``totals``."""
    counter = {name: sum_of(F.lit(1))}
    counted = (
        ordered_groups(rows, keys, order).with_preceding(**counter, **totals).rows()
    )
    return counted.withColumn(name, F.coalesce(name, F.lit(0)) + 1)
