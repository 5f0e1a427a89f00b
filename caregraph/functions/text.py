"""String expressions for IDs, names, messages and lists."""

import operator
import re
from functools import reduce
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a hex ID prefix with up to four letters. Stops before "ff", "fi" or "fl", which may be stored as a ligature.
_HEX_PREFIX_PATTERN = re.compile(r"[0-9-]*(?:(?:[a-e]|f(?![fil]))[0-9-]*){0,4}")


def upper_columns(*names: str, **aliases: str) -> list[Column]:
    """Return upper-cased columns for a ``select``. Pass ``new="old"`` to also rename a column.

    ID references may use any case, so IDs are always upper-cased before comparison.
    """
    return [
        F.upper(source).alias(name)
        for name, source in ({name: name for name in names} | aliases).items()
    ]


def matches_id(column: str, search_id: str) -> Column:
    """Return whether ``column`` equals ``search_id``, ignoring case.

    A case-insensitive comparison cannot be pushed down to the file scan, so the predicate also includes a
    prefix filter for every case variant of the ID's prefix.
    """
    is_equal = F.upper(column) == F.upper(F.lit(search_id))
    prefix = (
        _HEX_PREFIX_PATTERN.match(search_id.lower())[0]
        if search_id and search_id.isascii()
        else ""
    )
    case_variants = map(
        "".join,
        product(*(sorted({character, character.upper()}) for character in prefix)),
    )
    return (
        reduce(operator.or_, map(F.col(column).startswith, case_variants)) & is_equal
        if prefix
        else is_equal
    )


def is_alphabetic(text: Column) -> Column:
    """Return whether the string is non-empty and contains only Unicode letters."""
    return text.rlike(r"\A\p{L}+\z")


def capitalize(text: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def extract_first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of ``pattern``, or null if it is missing or empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def extract_all_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from every match of ``pattern``, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def join_sorted(values: Column | str, separator: str = ",") -> Column:
    """Sort an array in ascending order and join it into a string. An empty or null array gives ''."""
    return F.concat_ws(separator, F.sort_array(values).cast("array<string>"))
