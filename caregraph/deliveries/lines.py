"""Strict parsing of delivered CSV lines.

Spark's CSV reader is permissive: it accepts stray quotes, pads short lines and parses many number and date
formats. Deliveries need malformed lines rejected individually, so lines are validated with regular
expressions instead. A field must either contain no commas or quotes, or be fully quoted with embedded
quotes doubled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from caregraph.functions.text import extract_all_matches
from caregraph.functions.times import TIME_PATTERN, DATE_PATTERN
from caregraph.operators.reshape import with_column_no_inline
from caregraph.sources.csv_files import FIELD_PATTERN, RECORD_PATTERN
from caregraph.sources.schemas import DATASETS, parse_schema

LINE_COLUMNS = tuple(DATASETS["export_lines"].columns)

# The required format for each data type, ordered from narrowest type to widest.
TYPE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "date": DATE_PATTERN,
    "timestamp": f"{DATE_PATTERN}T{TIME_PATTERN}Z",
}

VALID_VERDICTS = ("no_key", "ok")


@dataclass(frozen=True)
class DeliveryFileSpec:
    """The schema of a delivered dataset: its typed columns in file order and its required key column."""

    dataset: str
    columns: Mapping[str, str]
    key: str

    @property
    def name(self) -> str:
        """The CSV file name."""
        return f"{self.dataset}.csv"

    @property
    def headings(self) -> list[str]:
        """The column names in the CSV header."""
        return [DATASETS[self.dataset].heading(column) for column in self.columns]


ENCOUNTER_FILE = DeliveryFileSpec(
    "encounters", DATASETS["encounters"].columns, key="id"
)
CONDITION_FILE = DeliveryFileSpec(
    "conditions",
    parse_schema(
        "start_time date, stop_time date, patient, encounter, code bigint, description"
    ),
    key="encounter",
)
DELIVERY_FILES = (ENCOUNTER_FILE, CONDITION_FILE)


def parse_field(field: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if it has the wrong format or is an invalid date or time."""
    return (
        field
        if data_type == "string"
        else F.when(
            field.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), field.try_cast(data_type)
        )
    )


def split_fields(lines: DataFrame, file_spec: DeliveryFileSpec) -> DataFrame:
    """Split one file's lines into a ``fields`` string array, which is null for headers and malformed lines."""
    line = F.col("line_text")
    raw_fields = (
        F.when(line == ",".join(file_spec.headings), None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(
            line.rlike(RECORD_PATTERN),
            extract_all_matches(F.concat(line, F.lit(",")), f"({FIELD_PATTERN}),", 1),
        )
    )

    def unquote(raw: Column) -> Column:
        unescaped = F.replace(
            raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(raw.isin("", '""'), None)
            .when(raw.startswith('"'), unescaped)
            .otherwise(raw)
        )

    split_lines = with_column_no_inline(
        lines.filter(F.col("file_name") == file_spec.name),
        "fields",
        F.transform(raw_fields, unquote),
    )
    return split_lines.withColumn(
        "fields", F.when(F.size("fields") == len(file_spec.columns), F.col("fields"))
    )


def parse_lines(lines: DataFrame, file_spec: DeliveryFileSpec) -> DataFrame:
    """Parse one file's lines into typed columns and add a validation ``verdict``.

    The verdict is the first that applies of empty, header, bad_shape, bad_value, no_key and ok. The typed
    columns are fully parsed only for no_key and ok.
    """
    fields = {
        name: F.col("fields")[position]
        for position, name in enumerate(file_spec.columns)
    }
    typed_lines = split_fields(lines, file_spec).withColumns(
        {
            name: parse_field(fields[name], data_type)
            for name, data_type in file_spec.columns.items()
        }
    )
    parse_failures = [
        fields[name].isNotNull() & F.isnull(name)
        for name, data_type in file_spec.columns.items()
        if data_type != "string"
    ]
    verdict = (
        F.when(is_empty_line(), "empty")
        .when(F.col("line_text") == ",".join(file_spec.headings), "header")
        .when(F.isnull("fields"), "bad_shape")
        .when(F.array_contains(F.array(*parse_failures), True), "bad_value")
        .when(F.isnull(file_spec.key), "no_key")
        .otherwise("ok")
    )
    return typed_lines.select(
        *LINE_COLUMNS, verdict.alias("verdict"), *file_spec.columns
    )


def is_empty_line() -> Column:
    """Return whether a line is null or empty."""
    return F.coalesce("line_text", F.lit("")) == ""


def get_rejected_lines(
    parsed_lines: DataFrame, accepted: tuple[str, ...] = ("ok",)
) -> DataFrame:
    """Return the lines to quarantine with their raw text and verdict, excluding headers and ``accepted`` verdicts."""
    return parsed_lines.filter(~F.col("verdict").isin("header", *accepted)).select(
        *LINE_COLUMNS, "verdict"
    )
