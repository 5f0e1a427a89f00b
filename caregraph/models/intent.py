"""Classify the intent of a chat question as patient history, general medical or administrative."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.functions.text import extract_all_matches
from caregraph.functions.times import utc_midnight
from caregraph.sources.export import Export
from caregraph.workspace import materialize, new_scratch_path

INTENTS = ("history", "general", "admin")
PREDICTION_START_DATE = date(2024, 12, 1)

_NUM_HASH_FEATURES = 2**14


def _with_ngrams(questions_df: DataFrame) -> DataFrame:
    """Tokenize the full message and add its unigrams and bigrams as ``terms``."""
    tokenized_df = questions_df.withColumn(
        "words", extract_all_matches(F.lower("message"), r"\p{L}+")
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda word, next_word: F.concat_ws(" ", word, next_word)
    )
    return tokenized_df.withColumn("terms", F.concat("words", bigrams))


def fit_intent_model(questions_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed terms, using the questions labelled with one of the three intents.

    One empty question per intent is added so that all three classes are present even when labels are scarce.
    """
    prior_df = questions_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(""), F.explode(F.lit(list(INTENTS)))
    )
    examples_df = (
        questions_df.filter(F.col("intent").isin(*INTENTS))
        .select("message", "intent")
        .union(prior_df)
    )
    label = F.array_position(F.lit(list(INTENTS)), F.col("intent")) - 1
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        LogisticRegression(regParam=0.05, standardization=False, maxIter=20),
    ]
    train_df = materialize(
        _with_ngrams(examples_df).select("terms", label.alias("label")), "examples"
    )
    return Pipeline(stages=stages).fit(train_df)


def predict_intents(model: PipelineModel, questions_df: DataFrame) -> DataFrame:
    """Add ``predicted_intent``, based only on the ``message`` column."""
    predicted_intent = F.lit(list(INTENTS))[F.col("prediction").cast("int")]
    return model.transform(_with_ngrams(questions_df)).select(
        *questions_df.columns, predicted_intent.alias("predicted_intent")
    )


def question_intent(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    predicted_from: date = PREDICTION_START_DATE,
) -> DataFrame:
    """Train on questions before ``predicted_from``, save the model to a new directory, and classify later ones."""
    messages_df = Export(spark, source_dir)["chat_messages"].filter(
        "sender = 'user' AND message <> ''"
    )
    is_training = F.col("sent_at") < utc_midnight(predicted_from)
    train_df, scoring_df = (
        messages_df.filter(split_filter)
        .select("message_id", "message", "intent")
        .distinct()
        for split_filter in (is_training, ~is_training)
    )
    model_dir = model_dir or new_scratch_path(spark, "intent-model")
    fit_intent_model(train_df).save(model_dir)
    return predict_intents(PipelineModel.load(model_dir), scoring_df).drop("message")
