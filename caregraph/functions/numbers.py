"""Column expressions for monetary amounts, numeric parsing and bucketing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = "-?[0-9]{1,18}"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]+)?"


def to_cents(dollars: str) -> Column:
    """Convert dollars to integer cents so that sums are exact in any order. Null is treated as 0."""
    return F.coalesce(F.round(F.col(dollars) * 100).cast("bigint"), F.lit(0))


def parse_int64(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign and surrounding spaces, returning null for anything else."""
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def is_measurement(text: Column) -> Column:
    """Return whether the whole string is a plain decimal number, unlike '<0.5', '1,200', ' 7.2', 'NaN' or free text."""
    return text.rlike(rf"\A{DECIMAL_PATTERN}\z")


def parse_measurement(text: Column) -> Column:
    """Cast a string to double if it passes :func:`is_measurement`, otherwise return null."""
    return F.when(is_measurement(text), text.try_cast("double"))


def bucketize(value: Column, upper_bounds: Sequence[int]) -> Column:
    """Return the bucket label for ``value``. For example, bounds (30, 60) give '0-30', '31-60' and '61+'.

    Negative values fall into the first bucket, and nulls stay null.
    """
    lower_bounds = [0, *(bound + 1 for bound in upper_bounds)]
    bounded_buckets = (
        F.when(value <= high, f"{low}-{high}")
        for low, high in zip(lower_bounds, upper_bounds, strict=False)
    )
    return F.coalesce(
        *bounded_buckets, F.when(value.isNotNull(), f"{lower_bounds[-1]}+")
    )
