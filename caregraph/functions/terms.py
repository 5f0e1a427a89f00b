"""Search terms for matching conditions and medications mentioned in questions.

Tokens are upper-cased runs of letters and ASCII digits. A condition matches on the full token sequence of
any of its descriptions, and a medication on the first token only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.functions.cleaning import MISSING_TEXT
from caregraph.functions.text import extract_all_matches

TERM_DATASETS = ("conditions", "medications")
TERM_COLUMNS = {"term": "array<string>", "dataset": "string", "code": "bigint"}


def tokenize(text: Column | str) -> Column:
    """Split a string into an array of upper-case tokens."""
    return extract_all_matches(F.upper(text), r"[\p{L}0-9]+")


def extract_terms(records: DataFrame) -> DataFrame:
    """Extract the distinct ``term`` token arrays from ``description`` for each ``dataset`` and ``code``."""
    tokens = tokenize("description")
    term = F.when(F.col("dataset") == "conditions", tokens).otherwise(
        F.slice(tokens, 1, 1)
    )
    descriptions = records.select("dataset", "code", "description").distinct()
    terms = descriptions.select("dataset", "code", term.alias("term")).distinct()
    return terms.filter((F.size("term") > 0) & (F.col("term") != F.lit([MISSING_TEXT])))


def contains_term(text: Column, term: Column | str) -> Column:
    """Return whether the tokens of ``term`` appear consecutively in ``text``."""

    def join_and_pad(tokens: Column | str) -> Column:
        return F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))

    return join_and_pad(tokenize(text)).contains(join_and_pad(term))
