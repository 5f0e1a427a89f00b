"""Count how many of the ten clinical files each encounter appears in. Ids are compared without normalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.sources.export import Export
from caregraph.sources.records import CLINICAL_FILES, clinical_events


def count_files(events: DataFrame) -> DataFrame:
    """Return ``file_count`` per ``encounter``, using a bitmask to avoid the extra shuffle of a distinct count."""
    file_bit = F.coalesce(
        *(
            F.when(F.col("dataset") == name, 1 << bit)
            for bit, name in enumerate(CLINICAL_FILES)
        )
    )
    return (
        events.filter(F.col("dataset").isin(*CLINICAL_FILES))
        .groupBy("encounter")
        .agg(F.bit_count(F.bit_or(file_bit)).cast("bigint").alias("file_count"))
    )


def encounter_file_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the file count for every encounter value, including null, in descending order of count."""
    return count_files(clinical_events(Export(spark, source_dir))).orderBy(
        F.desc("file_count"), "encounter"
    )


def encounters_in_all_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the encounters with a record in every clinical file. These make the most complete examples."""
    counts = count_files(
        clinical_events(Export(spark, source_dir)).filter(
            F.col("encounter").isNotNull()
        )
    )
    return counts.filter(F.col("file_count") == len(CLINICAL_FILES)).select("encounter")
