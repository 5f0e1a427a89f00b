"""Hospital stays and readmissions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.times import SECONDS_PER_DAY
from caregraph.operators.ordered import min_of, ordered_groups
from caregraph.operators.reshape import unpivot_groups
from caregraph.sources.export import Export
from caregraph.sources.records import deduplicate_encounters

READMISSION_DAYS = 30


def get_inpatient_stays(encounters: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated inpatient encounters that have a patient and a valid time range, with the given columns."""
    is_valid_stay = "upper(encounterclass) = 'INPATIENT' AND patient IS NOT NULL AND stop_time >= start_time"
    return deduplicate_encounters(
        encounters.filter(is_valid_stay), "start_time", "stop_time", *columns
    )


def with_readmissions(
    stays: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Add ``next_admission``, the patient's first admission strictly after discharge, and a ``readmitted`` flag.

    The flag is set if that admission falls within ``within_days``. Admissions and discharges are sorted by
    descending time, so the rows preceding a discharge include all later admissions.
    """
    event_columns = [("stop_time", F.lit(False)), ("start_time", F.lit(True))]
    events = unpivot_groups(stays, stays.columns, event_columns, ["at", "is_admission"])
    with_next_admission = (
        ordered_groups(
            events, ["patient"], [-F.unix_micros("at"), "is_admission", "encounter"]
        )
        .with_preceding(
            next_admission=min_of(F.when(F.col("is_admission"), F.col("at")))
        )
        .rows()
    )
    is_readmitted = (
        F.unix_seconds("next_admission") - F.unix_seconds("stop_time")
        <= within_days * SECONDS_PER_DAY
    )
    return with_next_admission.filter("NOT is_admission").select(
        *stays.columns,
        "next_admission",
        F.coalesce(is_readmitted, F.lit(False)).alias("readmitted")
    )


def readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all inpatient stays, flagging those followed by a readmission within 30 days."""
    return with_readmissions(
        get_inpatient_stays(Export(spark, source_dir)["encounters"])
    ).drop("start_time")
