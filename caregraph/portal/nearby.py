"""Nearest-neighbor search for the hospitals and practices closest to a patient's home."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.text import upper_columns
from caregraph.operators.nearest_points import nearest_points
from caregraph.sources.export import Export
from caregraph.sources.records import deduplicate_encounters

MAX_NEARBY_RESULTS = 3


def nearest_organizations(
    spark: SparkSession, source_dir: str, count: int = MAX_NEARBY_RESULTS
) -> DataFrame:
    """Return each patient's nearest organizations, ranked in ``place``, with the patient's encounter count at each.

    There is no distance limit. Patients and organizations without valid coordinates of their own are excluded.
    """
    export = Export(spark, source_dir)
    patient_coords, org_coords = (
        export[table].select(*upper_columns("id"), "lat", "lon")
        for table in ("patients", "organizations")
    )
    nearest = nearest_points(patient_coords, org_coords, count).toDF(
        "patient", "place", "organization", "distance_km"
    )
    encounters = deduplicate_encounters(
        export["encounters"], *upper_columns("organization")
    )
    encounter_counts = encounters.groupBy("patient", "organization").agg(
        F.count("*").alias("n_encounters")
    )
    with_counts = nearest.join(
        encounter_counts, ["patient", "organization"], "left"
    ).fillna({"n_encounters": 0})
    return with_counts.select(*nearest.columns, "n_encounters")
