"""Unions, unpivots and nesting."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that fully match ``pattern``, ignoring case."""
    return [name for name in df.columns if re.fullmatch(pattern, name, re.IGNORECASE)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Spark reanalyses the plan after each union, which is far cheaper for a balanced tree than for a chain.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def tagged_union(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Like :func:`union_all`, with a leading ``tag_col`` column holding the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def unpivot_values(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    value_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Unpivot ``value_cols`` into ``output_col``, producing one row per non-null value."""
    return df.select(
        *id_cols, F.explode(F.array(*value_cols)).alias(output_col)
    ).filter(F.col(output_col).isNotNull())


def unpivot_groups(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    groups: Iterable[Sequence[Column | str]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Unpivot groups of parallel columns into ``output_cols`` in a single pass, producing one row per group."""
    value_cols = [column for group in groups for column in group]
    return df.select(
        *id_cols,
        F.stack(F.lit(len(value_cols) // len(output_cols)), *value_cols).alias(
            *output_cols
        )
    )


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    output_col: str,
    distinct: bool = True,
) -> DataFrame:
    """Nest each parent's child rows in ``output_col``, as an array of structs sorted by their fields.

    With ``distinct``, children are deduplicated before the shuffle, so duplicates add no shuffle cost.
    """
    child_struct = F.struct(*(column for column in children.columns if column != key))
    collect_fn = F.collect_set if distinct else F.collect_list
    nested = children.groupBy(key).agg(
        F.sort_array(collect_fn(child_struct)).alias(output_col)
    )
    return parents.join(nested, key, "left").select(
        *parents.columns, F.coalesce(output_col, F.array()).alias(output_col)
    )


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column. With plain ``withColumn``, the optimizer would inline it into every filter on it."""
    return df.withColumn(name, F.explode_outer(F.array(expr)))
