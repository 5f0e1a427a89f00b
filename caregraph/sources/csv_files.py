"""Read and write CSV files with headers. Quotes are escaped by doubling, whitespace is kept, and empty fields are null.

A quote only opens a quoted value at the start of a field, so an inch mark is treated as a literal character.
Each line may end in either LF or CRLF.
"""

import csv
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregraph.sources import quote_states
from caregraph.sources.schemas import Dataset, to_ddl
from caregraph.workspace import materialize

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(quote_states)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^,"]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"

# Lenient variants that allow quotes in unquoted fields, and a pattern for lines whose last field has an unclosed quote.
_LENIENT_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'
_LENIENT_RECORD_PATTERN = (
    rf"\A{_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*+\z"
)
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# Limit the file size because most readers cannot split a file that contains multiline values.
CSV_WRITE_OPTIONS = {
    **_DIALECT,
    "header": True,
    "maxRecordsPerFile": 1_000_000,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# With its default options, the parser drops NUL characters.
CSV_READ_OPTIONS = {**_DIALECT, "charToEscapeQuoteEscaping": '"', "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, dataset: Dataset) -> None:
    """Write ``df`` to a new folder of CSV files that round-trip losslessly through :func:`read_csv`."""
    df.toDF(*map(dataset.heading, df.columns)).write.options(**CSV_WRITE_OPTIONS).csv(
        path, quoteAll=True
    )


def _read_first_line(spark: SparkSession, path: str) -> str:
    line = spark.read.text(path, lineSep="\n").first()
    if line is None:
        raise ValueError(f"{path} has no header")
    return line.value


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a CSV file or folder as string columns, keeping the original header names."""
    header = _read_first_line(spark, path)
    return _read(
        spark,
        path,
        header,
        dict.fromkeys(next(csv.reader([header])), "string"),
        multiline,
        numbered=False,
    )


def read_csv(
    spark: SparkSession, path: str, dataset: Dataset, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or folder using the dataset's declared schema.

    Columns are matched by header name in any order, and unknown columns are ignored. The read fails on
    a missing column or a value that cannot be parsed as its type. If the files have no ``line_no``
    column, it is derived from each record's position.

    Large files are read in parallel, even if quoted values contain line breaks. Only records that span
    a block boundary are shuffled. If ``multiline`` is false, each line is treated as one record.
    """
    header = _read_first_line(spark, path)
    header_names = next(csv.reader([header]))
    file_columns = [dataset.column_for(header_name) for header_name in header_names]
    columns = dataset.columns_with_extras(file_columns)
    missing = [
        dataset.heading(name)
        for name in columns
        if name not in file_columns and name != "line_no"
    ]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")

    schema = {
        header_name: columns.get(name, "string")
        for header_name, name in zip(header_names, file_columns, strict=True)
    }
    needs_line_no = "line_no" in columns and "line_no" not in file_columns
    df = _read(spark, path, header, schema, multiline, needs_line_no)
    return df.toDF(*file_columns, *df.columns[len(file_columns) :]).select(*columns)


def _read(
    spark: SparkSession,
    path: str,
    header: str,
    schema: Mapping[str, str],
    multiline: bool,
    numbered: bool,
) -> DataFrame:
    """Parse records into columns named after the header, appending ``line_no`` if ``numbered`` is true."""
    record = F.col("text")
    raw_df = _read_records(spark, path, header, multiline).withColumn(
        "text", strip_carriage_return(record)
    )

    # Validate the quoting of multiline records: two stray quotes would merge all lines between them into one record.
    is_malformed = F.col("spans_lines") & ~record.rlike(_LENIENT_RECORD_PATTERN)
    validated = F.when(
        is_malformed,
        F.raise_error(F.concat(F.lit("stray quote in record "), "line_no")),
    ).otherwise(record)
    fields = F.from_csv(
        validated, F.lit(to_ddl(schema)), {**CSV_READ_OPTIONS, "lineSep": "\n"}
    )
    parsed_df = raw_df.select(fields.alias("fields"), "line_no")
    return (
        parsed_df.select("fields.*", "line_no")
        if numbered
        else parsed_df.select("fields.*")
    )


def _read_records(
    spark: SparkSession, path: str, header: str, multiline: bool
) -> DataFrame:
    """Return ``line_no``, ``text`` and ``spans_lines`` for each non-header record. See :mod:`quote_states`."""
    # Both passes must see the same blocks. By default, Spark sizes them based on the currently available executors.
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)

    text = F.col("value")
    has_quote = text.contains('"') & F.lit(multiline)
    lines_df = spark.read.text(path, lineSep="\n").select(
        text.alias("text"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.xxhash64(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "_metadata.file_block_length",
        ).alias("block"),
        # Whitespace sorts before "!", so comparing the first byte skips the regex for most lines.
        ((text < "!") & text.rlike(r"\A\s*+\z")).alias("is_blank"),
        (has_quote & text.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}")).alias("opens"),
        (
            ~has_quote
            | text.rlike(
                rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|"[^,]*+,{_UNCLOSED_QUOTE_PATTERN})'
            )
        ).alias("stays_open"),
    )

    # Safe to collect: there is one row per block, the same as in the list of file splits that Spark already keeps.
    summaries_df = lines_df.drop("text").mapInArrow(
        quote_states.summarize_blocks, quote_states.BLOCK_SUMMARY_SCHEMA
    )
    block_states = quote_states.resolve_block_states(summaries_df.toArrow())
    broadcast_states = spark.sparkContext.broadcast(
        {block: tuple(state) for block, state in block_states.items()}
    )

    def build_fragments(df: DataFrame) -> DataFrame:
        join_lines = quote_states.record_pieces
        return df.drop("file", "start").mapInArrow(
            lambda batches: join_lines(batches, broadcast_states.value, header),
            quote_states.FRAGMENT_SCHEMA,
        )

    complete_df = (
        build_fragments(lines_df)
        .filter("is_whole")
        .select("line_no", "text", "spans_lines")
    )
    boundary_blocks = [
        f"{block}L"
        for block, state in block_states.items()
        if state.begins_inside or state.ends_inside
    ]
    if not boundary_blocks:
        return complete_df
    partial_df = build_fragments(
        lines_df.filter(f"block IN ({', '.join(boundary_blocks)})")
    ).filter("NOT is_whole")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "text")))
    return complete_df.union(
        partial_df.groupBy("line_no").agg(
            F.array_join(sorted_fragments["text"], "\n"), F.lit(True)
        )
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by splitting CRLF-terminated text on LF."""
    stripped = F.substring(line.cast("binary"), 1, F.octet_length(line) - 1).cast(
        "string"
    )
    return F.when(line.endswith("\r"), stripped).otherwise(line)


def with_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` to a file scan, ordered by file name and position within the file.

    Each task numbers the rows of its own file blocks, so only one row per block needs a global sort.
    """
    positions_df = _with_block_positions(scan_df)
    block_stats_df = positions_df.groupBy("_block").agg(
        F.count("*").alias("n_rows"), F.max("_row").alias("last_row")
    )
    last_line_no = F.sum("n_rows").over(Window.orderBy("_block"))
    offsets_df = block_stats_df.select(
        "_block", (last_line_no - F.col("last_row")).alias("_shift")
    )
    return (
        positions_df.join(materialize(offsets_df, "blocks"), "_block")
        .withColumn("line_no", F.col("_row") + F.col("_shift"))
        .drop("_block", "_row", "_shift")
    )


def _with_block_positions(scan_df: DataFrame) -> DataFrame:
    """Add each row's file ``_block`` and a ``_row`` number that is sequential within the block."""
    block = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return materialize(
        scan_df.withColumns({"_block": block, "_row": F.monotonically_increasing_id()}),
        "scanned",
    )
