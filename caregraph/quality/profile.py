"""Profiling of missing values, and of real values that collide with the sentinels used in cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructField, TimestampType

from caregraph.functions.cleaning import MISSING_DAY, MISSING_NUMBER, MISSING_TEXT
from caregraph.operators.reshape import tagged_union
from caregraph.sources.export import Export

PROFILED_TABLES = (
    "patients",
    "organizations",
    "providers",
    "payers",
    "encounters",
    "claims",
    "observations",
    "payer_transitions",
)


def _column_stats_sql(field: StructField) -> str:
    column = f"`{field.name}`"
    is_blank = "false"
    is_sentinel = "false"
    match field.dataType:
        case StringType():
            is_blank = f"trim({column}) = ''"
            is_sentinel = f"upper({column}) = '{MISSING_TEXT}'"
        case NumericType():
            is_sentinel = f"{column} = {MISSING_NUMBER}"
        case TimestampType():
            is_sentinel = f"{column} = TIMESTAMP '{MISSING_DAY}T00:00:00Z'"
    return f"""struct('{field.name}' AS column_name, count(*) AS n_rows, count_if({column} IS NULL) AS n_null,
        count_if({is_blank}) AS n_blank, count_if({is_sentinel}) AS n_sentinel)"""


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows, nulls, blank strings and sentinel values for every column in a single scan."""
    return df.selectExpr(
        f"array({', '.join(map(_column_stats_sql, df.schema))}) AS counts"
    ).selectExpr("inline(counts)")


def missing_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run :func:`profile_columns` on the party, encounter, claim, observation and insurance tables."""
    export = Export(spark, source_dir)
    return tagged_union(
        {table: profile_columns(export[table]) for table in PROFILED_TABLES},
        "table_name",
    )
