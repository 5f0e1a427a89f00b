"""UTC date and timestamp expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Sentinel end time for open-ended intervals: epoch seconds of the first instant after year 9999.
MAX_EPOCH_SECONDS = 253_402_300_800

# The default as-of date for reports.
REPORT_DAY = date(2025, 1, 1)

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def utc_midnight(day: date | Column) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return F.timestamp_seconds(F.unix_date(F.lit(day)).cast("bigint") * SECONDS_PER_DAY)


def format_utc(column: str) -> Column:
    """Format a timestamp column in UTC with second precision, such as ``2024-03-09 17:05:00``."""
    return F.expr(
        f"CAST(TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds({column})) AS string)"
    )


def parse_utc(text: Column) -> Column:
    """Parse a valid UTC timestamp formatted exactly like ``2024-03-09 17:05:00``, returning null for anything else."""
    return F.when(
        text.rlike(rf"\A{DATE_PATTERN} {TIME_PATTERN}\z"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def end_epoch_seconds(end_time: Column | str) -> Column:
    """Convert an end time to epoch seconds, mapping null (open-ended) to ``MAX_EPOCH_SECONDS``."""
    return F.coalesce(F.unix_seconds(end_time), F.lit(MAX_EPOCH_SECONDS))


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in completed years on ``as_of_date``."""
    is_before_birthday = F.month(birth_date) * 100 + F.day(birth_date) > F.month(
        as_of_date
    ) * 100 + F.day(as_of_date)
    return F.year(as_of_date) - F.year(birth_date) - is_before_birthday.cast("int")
