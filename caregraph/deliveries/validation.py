"""Pre-load validation and schema drift detection for deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.deliveries.lines import (
    DELIVERY_FILES,
    TYPE_PATTERNS,
    LINE_COLUMNS,
    DeliveryFileSpec,
    is_empty_line,
    parse_lines,
    parse_field,
    get_rejected_lines,
    split_fields,
)
from caregraph.operators.reshape import union_all
from caregraph.sources.export import Export
from caregraph.sources.tables import publish
from caregraph.workspace import materialize, new_scratch_path


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return every line with its verdict. Non-empty lines from unexpected files are marked ``bad_shape``."""
    unexpected_lines = lines.filter(
        ~F.col("file_name").isin([file_spec.name for file_spec in DELIVERY_FILES])
    )
    verdict_dfs = [parse_lines(lines, file_spec) for file_spec in DELIVERY_FILES]
    verdict_dfs.append(
        unexpected_lines.withColumn(
            "verdict", F.when(is_empty_line(), "empty").otherwise("bad_shape")
        )
    )
    return union_all(df.select(*LINE_COLUMNS, "verdict") for df in verdict_dfs)


def validate_deliveries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines in ``output_dir`` and return verdict counts per delivery and file."""
    verdicts = validate_lines(Export(spark, source_dir)["export_lines"])
    text_unless_ok = F.when(F.col("verdict") != "ok", F.col("line_text"))
    verdicts = materialize(verdicts.withColumn("line_text", text_unless_ok), "verdicts")
    publish(
        get_rejected_lines(verdicts, accepted=("ok", "empty")),
        output_dir or new_scratch_path(spark, "quarantine"),
    )
    return verdicts.groupBy("delivery", "file_name", "verdict").agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def infer_types(lines: DataFrame, file_spec: DeliveryFileSpec) -> DataFrame:
    """Infer the narrowest type that fits all values per delivery and column, and flag drift from the declared type."""
    field = F.col("field")
    position = F.col("place")
    n_values = F.col("n_values")
    counts = (
        split_fields(lines, file_spec)
        .select("delivery", "file_name", F.posexplode("fields").alias("place", "field"))
        .groupBy("delivery", "file_name", "place")
        .agg(
            F.count(field).alias("n_values"),
            F.count_if(field.isNull()).alias("n_nulls"),
            *(
                F.count(parse_field(field, data_type)).alias(f"n_{data_type}")
                for data_type in TYPE_PATTERNS
            ),
        )
    )
    candidate_types = (
        F.when((n_values > 0) & (F.col(f"n_{data_type}") == n_values), data_type)
        for data_type in TYPE_PATTERNS
    )
    inferred_type = F.coalesce(*candidate_types, F.lit("string"))
    return counts.select(
        "delivery",
        "file_name",
        F.lit(file_spec.headings)[position].alias("column_name"),
        "n_values",
        "n_nulls",
        inferred_type.alias("inferred_type"),
        (inferred_type != F.lit(list(file_spec.columns.values()))[position]).alias(
            "drifted"
        ),
    )


def infer_csv_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`infer_types` on all delivered files to show where inferred types differ from the declared schema."""
    lines = Export(spark, source_dir)["export_lines"]
    return union_all(infer_types(lines, file_spec) for file_spec in DELIVERY_FILES)
