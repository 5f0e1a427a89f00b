"""One-time ingestion of raw CSV files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.deliveries.lines import (
    LINE_COLUMNS,
    VALID_VERDICTS,
    DeliveryFileSpec,
    parse_lines,
    get_rejected_lines,
)
from caregraph.functions.times import utc_year
from caregraph.sources import files
from caregraph.sources.csv_files import (
    with_line_numbers,
    read_csv,
    strip_carriage_return,
)
from caregraph.sources.schemas import DATASETS
from caregraph.sources.tables import empty_dataframe, publish
from caregraph.workspace import materialize


def read_delivery_folders(
    spark: SparkSession, base_dir: str, file_name: str
) -> DataFrame:
    """Read the raw lines of ``<base_dir>/delivery=<n>/<file_name>`` for every delivery.

    Each path may be a file or a directory. Lines end with LF or CRLF and are numbered by position.
    """
    paths = files.glob(spark, f"{base_dir}/delivery=*/{file_name}")
    if not paths:
        return empty_dataframe(spark, DATASETS["export_lines"].columns)
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.regexp_extract("_metadata.file_path", r".*/delivery=(-?\d+)/", 1)
        .cast("bigint")
        .alias("delivery"),
        F.lit(file_name).alias("file_name"),
        strip_carriage_return(F.col("value")).alias("line_text"),
    )
    return with_line_numbers(lines).select(*LINE_COLUMNS)


def ingest_lines(
    lines: DataFrame, file_spec: DeliveryFileSpec, output_dir: str
) -> DataFrame:
    """Write one file's valid lines to the typed table ``rows`` and return it. No cleaning is applied.

    All other lines except headers are written to ``quarantine`` with their raw text.
    """
    parsed_lines = materialize(parse_lines(lines, file_spec), "parsed-lines")
    publish(
        get_rejected_lines(parsed_lines, VALID_VERDICTS), f"{output_dir}/quarantine"
    )
    valid_rows = parsed_lines.filter(F.col("verdict").isin(*VALID_VERDICTS)).select(
        "line_no", "delivery", *file_spec.columns
    )
    return publish(valid_rows, f"{output_dir}/rows")


def ingest_observations(
    spark: SparkSession, csv_path: str, output_dir: str
) -> DataFrame:
    """Write an observations CSV export to a typed table partitioned by UTC year, overwriting existing data."""
    observations = read_csv(spark, csv_path, DATASETS["observations"])
    return publish(
        observations.withColumn("obs_year", utc_year("obs_time")),
        output_dir,
        partition_by=["obs_year"],
    )
