"""Predict the risk of readmission within 30 days of a hospital stay."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.clinical.stays import (
    READMISSION_DAYS,
    get_inpatient_stays,
    with_readmissions,
)
from caregraph.functions.text import upper_columns
from caregraph.functions.times import (
    SECONDS_PER_DAY,
    age_in_years,
    utc_date,
    utc_midnight,
)
from caregraph.operators.joins import lookup_join
from caregraph.operators.ordered import with_row_number
from caregraph.sources.export import Export
from caregraph.workspace import materialize, new_scratch_path

SCORING_START_DATE = date(2024, 1, 1)
SCORING_END_DATE = date(2024, 12, 1)

_TYPICAL_AGE = 50
_FEATURES = ("log_days", "age_decades", "log_stay_number", "log_stay_number_squared")


def build_stay_features(encounters_df: DataFrame, patients_df: DataFrame) -> DataFrame:
    """Return each stay's label and the features known at discharge: length of stay, age and prior stays."""
    stays_df = materialize(
        with_readmissions(get_inpatient_stays(encounters_df)), "stays"
    )
    stays_df = with_row_number(
        stays_df, ["patient"], ["start_time", "encounter"], "stay_number"
    )
    stays_df = lookup_join(
        stays_df,
        patients_df.select(*upper_columns(patient="id"), "birthdate"),
        "patient",
        "left",
    )
    stay_days = (
        F.unix_seconds("stop_time") - F.unix_seconds("start_time")
    ) / SECONDS_PER_DAY
    age = F.coalesce(
        age_in_years(F.col("birthdate"), utc_date("start_time")), F.lit(_TYPICAL_AGE)
    )
    features = (
        F.log1p(stay_days),
        (age - _TYPICAL_AGE) / 10,
        F.log("stay_number"),
        F.log("stay_number") ** 2,
    )
    feature_cols = (
        feature.alias(name) for feature, name in zip(features, _FEATURES, strict=True)
    )
    return stays_df.select("encounter", "stop_time", "readmitted", *feature_cols)


def _with_feature_vector(stays_df: DataFrame) -> DataFrame:
    return stays_df.withColumn("features", array_to_vector(F.array(*_FEATURES)))


def fit_risk_model(stays_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the output of :func:`build_stay_features`.

    One low-weight synthetic example per class keeps the fit well-defined when the input is empty or has one class.
    """
    examples_df = stays_df.selectExpr(
        "CAST(readmitted AS double) AS label", "1D AS weight", *_FEATURES
    )
    prior_df = stays_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "CAST(id AS double)", "0.01D", *("0D" for _ in _FEATURES)
    )
    return LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4).fit(
        _with_feature_vector(examples_df.union(prior_df))
    )


def score_risk(model: LogisticRegressionModel, stays_df: DataFrame) -> DataFrame:
    """Return each stay's actual outcome and predicted ``risk``."""
    scored_df = model.transform(_with_feature_vector(stays_df))
    return scored_df.select(
        "encounter",
        "readmitted",
        vector_to_array(F.col("probability"))[1].alias("risk"),
    )


def readmission_risk(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    scored_from: date = SCORING_START_DATE,
    scored_until: date = SCORING_END_DATE,
) -> DataFrame:
    """Fit a model, save it to the new directory ``model_dir``, and score the stays that ended in the given period.

    To avoid label leakage, training uses only stays whose readmission window closed before that period began.
    """
    export = Export(spark, source_dir)
    stays_df = materialize(
        build_stay_features(export["encounters"], export["patients"]), "stay-features"
    )
    stop_time = F.col("stop_time")
    train_df = stays_df.filter(
        stop_time < utc_midnight(scored_from - timedelta(days=READMISSION_DAYS + 1))
    )
    scoring_df = stays_df.filter(
        (stop_time >= utc_midnight(scored_from))
        & (stop_time < utc_midnight(scored_until))
    )

    model_dir = model_dir or new_scratch_path(spark, "readmission-model")
    fit_risk_model(train_df).save(model_dir)
    return score_risk(LogisticRegressionModel.load(model_dir), scoring_df)
