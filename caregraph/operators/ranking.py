"""Top-k selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark applies the row number limit in every task before the shuffle, so even a heavily skewed group
    shuffles only ``k`` rows per task. ``order_by`` should break all ties, or the result is nondeterministic.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
