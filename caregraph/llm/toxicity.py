"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregraph.llm.abuse_features import INSULTS, Lexicon, learn_term_weights
from caregraph.llm.samples import sample_labelled_texts
from caregraph.operators.reshape import union_all
from caregraph.workspace import materialize

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.7

_N_FOLDS = 4
_N_TREE_FOLDS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon plus GBT and calibration ``stages``. If ``stages`` is None, every score is ``constant``."""

    lexicon: Lexicon
    stages: PipelineModel | None
    constant: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the estimated probability that the full text is toxic.

        Null text is treated as empty. Each input row produces one output row, including duplicates and rows
        with a null id. Other columns are ignored, and empty input produces empty output.
        """
        return self._scored(docs.select("doc_id", "text")).select(
            "document.doc_id", "score"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep rows that score below ``threshold``, preserving all input columns regardless of their names."""
        return (
            self._scored(docs).filter(F.col("score") < threshold).select("document.*")
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        nested_docs = docs.select(F.struct(F.col("*")).alias("document"))
        if self.stages is None:
            return nested_docs.withColumn("score", F.lit(self.constant))
        features = array_to_vector(self.lexicon.features("document.text"))
        return self.stages.transform(nested_docs.withColumn("features", features))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    insults: Sequence[str] = INSULTS,
    n_trees: int = 16,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic, 0 for clean); see :func:`sample_labelled_texts` for
    null and duplicate handling. If the sample has no toxic documents all scores are 0, and if it has only
    toxic documents they are 1.

    The lexicon is also learned from the labels. To avoid target leakage into the trees, each training text
    gets its features from a lexicon fitted without its fold. Likewise, the calibration is fitted on
    out-of-fold predictions. The final GBT model is trained on the full sample.
    """
    lexicon_fold = F.pmod(F.xxhash64("text"), F.lit(_N_FOLDS))
    sample = materialize(
        sample_labelled_texts(docs, labels, max_rows).withColumn("fold", lexicon_fold),
        "toxicity-sample",
    )
    classes = {label for (label,) in sample.select("label").distinct().collect()}
    if len(classes) < 2:
        return ToxicityModel(Lexicon({}, insults), None, float(any(classes)))

    *fold_lexicons, lexicon = (
        Lexicon(weights, insults) for weights in learn_term_weights(sample, _N_FOLDS)
    )
    features_df = union_all(
        sample.filter(F.col("fold") == fold).select(
            "label", fold_lexicon.features("text").alias("features")
        )
        for fold, fold_lexicon in enumerate(fold_lexicons)
    )

    # Stratified round-robin fold assignment keeps every training split non-empty and the order deterministic.
    row_number = F.row_number().over(
        Window.orderBy("label", F.xxhash64("features"), "features")
    )
    train_df = materialize(
        features_df.withColumn("fold", row_number % _N_TREE_FOLDS), "toxicity-features"
    )
    train_df = train_df.select(
        "fold",
        F.col("label").cast("double"),
        array_to_vector(F.col("features")).alias("features"),
    )

    def fit_excluding_fold(fold: int) -> GBTClassificationModel:
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, maxBins=128, stepSize=0.3, seed=0
        )
        return classifier.fit(train_df.filter(F.col("fold") != fold))

    *fold_models, final_model = map(fit_excluding_fold, range(_N_TREE_FOLDS + 1))
    out_of_fold_predictions = union_all(
        fold_model.transform(train_df.filter(F.col("fold") == fold))
        for fold, fold_model in enumerate(fold_models)
    )
    calibrator = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return ToxicityModel(
        lexicon, PipelineModel([final_model, calibrator.fit(out_of_fold_predictions)])
    )
