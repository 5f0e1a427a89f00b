"""Cleaning applied to source rows before they are loaded into the graph.

Node keys cannot be null, so missing values are replaced with sentinel values. Strings are upper-cased so
that IDs and names match case-insensitively. Whitespace is not trimmed.
"""

from collections.abc import Collection, Mapping
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampType

from caregraph.functions.times import utc_midnight

MISSING_TEXT = "UNKNOWN"
MISSING_NUMBER = -999
MISSING_AMOUNT = 0
MISSING_DAY = date(1900, 1, 1)


def clean_text(text: Column | str) -> Column:
    """Upper-case a string, replacing null with ``MISSING_TEXT``."""
    return F.coalesce(F.upper(text), F.lit(MISSING_TEXT))


def clean_number(number: Column | str) -> Column:
    """Replace null with ``MISSING_NUMBER``."""
    return F.coalesce(number, F.lit(MISSING_NUMBER))


def recode(value: Column | str, mapping: Mapping[str, str], default: Column) -> Column:
    """Look up a value in ``mapping`` by exact match, returning ``default`` for nulls and unmapped values."""
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(F.try_element_at(lookup_map, value), default)


def _columns_of_type(
    rows: DataFrame, data_type: type[DataType], exclude: Collection[str] = ()
) -> list[str]:
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def fill_strings(rows: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Fill nulls in string columns."""
    return rows.fillna(MISSING_TEXT, _columns_of_type(rows, StringType, exclude))


def fill_numbers(rows: DataFrame, amounts: Collection[str] = ()) -> DataFrame:
    """Fill nulls in numeric columns. Columns in ``amounts`` are filled with 0 so they can be summed."""
    fill_values = {
        name: MISSING_AMOUNT if name in amounts else MISSING_NUMBER
        for name in _columns_of_type(rows, NumericType)
    }
    return rows.fillna(fill_values) if fill_values else rows


def fill_timestamps(rows: DataFrame) -> DataFrame:
    """Fill nulls in timestamp columns. Date columns are left unchanged."""
    fill_value = utc_midnight(MISSING_DAY)
    return rows.withColumns(
        {
            name: F.coalesce(name, fill_value)
            for name in _columns_of_type(rows, TimestampType)
        }
    )


def upper_strings(rows: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Upper-case string columns."""
    string_columns = _columns_of_type(rows, StringType, exclude)
    return rows.selectExpr(
        *(
            f"upper(`{name}`) AS `{name}`" if name in string_columns else f"`{name}`"
            for name in rows.columns
        )
    )


def clean(
    rows: DataFrame, amounts: Collection[str] = (), keep_null: Collection[str] = ()
) -> DataFrame:
    """Fill null strings and numbers, then upper-case strings. String columns in ``keep_null`` are not filled."""
    return upper_strings(fill_numbers(fill_strings(rows, keep_null), amounts))
