"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The model is fitted on a bounded sample of labelled texts, then scores every text without a shuffle.
Training features use out-of-fold lexicons, so they behave as they will on unseen texts. One fold is
held out from tree training and used for calibration.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.llm.batches import list_array, map_texts, text_bytes
from spendloom.llm.columns import pack_columns, columns_except, text_or_empty
from spendloom.llm.toxicity_features import FEATURES, Featurizer
from spendloom.llm.toxicity_lexicon import Lexicon, learn_lexicons
from spendloom.operators.costly import with_column_once
from spendloom.storage.scratch import scratch_table, working_tables

RESULT_COLUMNS = ("score", "predicted")
FOLDS = 5
THRESHOLD = 0.5
_GBT_PARAMS = {"stepSize": 0.2, "maxBins": 128, "minInstancesPerNode": 4, "seed": 0}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, GBT model and calibrator. Without trees, every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


@working_tables()
def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    n_trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a toxicity model on the labelled rows of ``documents`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``max_examples`` labelled documents are
    sampled by a hash of their id, and the lexicon has at most ``max_terms`` entries. Null ids and
    labels are ignored. For duplicate ids, the maximum label and text are used. Unless the sample
    contains both classes, no classifier is trained: every text then scores the fraction of toxic
    examples, or 0 if there are none.
    """
    examples = _sample_training_examples(documents, labels, max_examples)
    base_rate = examples.selectExpr("zeroifnull(avg(toxic))").first()[0]
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)
    *out_of_fold_lexicons, lexicon = learn_lexicons(examples, FOLDS, max_terms)
    featurized = reduce(
        DataFrame.union,
        (
            examples.where(F.col("fold") == fold).withColumn(
                "features", _build_feature_column(fold_lexicon)
            )
            for fold, fold_lexicon in enumerate(out_of_fold_lexicons)
        ),
    )
    # The sample is small, so use one sorted partition to make the fit independent of partitioning.
    featurized = (
        scratch_table(featurized.drop("text"))
        .coalesce(1)
        .sortWithinPartitions("example")
    )
    featurized = featurized.withColumn("features", array_to_vector("features"))
    training = featurized.where("fold > 0")
    classifier = GBTClassifier(
        labelCol="toxic", maxIter=n_trees, maxDepth=depth, **_GBT_PARAMS
    )
    gbt_model = classifier.fit(featurized if training.isEmpty() else training)
    # Add both endpoints so that calibration is defined however small the holdout fold is.
    endpoints = documents.sparkSession.sql("VALUES (0D, 0), (1D, 1)")
    holdout = _predict_uncalibrated(featurized.where("fold = 0"), gbt_model).select(
        "raw", "toxic"
    )
    calibrator = IsotonicRegression(
        featuresCol="raw", labelCol="toxic", predictionCol="score"
    )
    return ToxicityModel(
        base_rate, lexicon, gbt_model, calibrator.fit(holdout.union(endpoints))
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label for each row's full ``text``.

    ``predicted`` is 1 if the score is at least 0.5, otherwise 0. The score depends only on the
    text, and null texts are treated as empty. Duplicate rows get the same score, and empty input
    gives an empty result.
    """
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    if model.trees is None:
        constant_score = F.lit(float(model.base_rate)).alias("score")
        scored = documents.select(
            *columns_except(documents, RESULT_COLUMNS), constant_score
        )
        return scored.select("*", predicted)
    packed = documents.select(pack_columns(documents, RESULT_COLUMNS), "text")
    featurized = with_column_once(
        packed, "features", _build_feature_column(model.lexicon)
    )
    uncalibrated = _predict_uncalibrated(
        featurized.withColumn("features", array_to_vector("features")), model.trees
    )
    return model.calibration.transform(uncalibrated).select("row.*", "score", predicted)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents and assign folds, putting identical texts in the same fold.

    Ids are sampled first so that only the sampled texts are shuffled.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("int(max(int(toxic)) > 0) AS toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return scratch_table(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.xxhash64("doc_id").alias("example"), "toxic")
        .agg(F.max(text_or_empty()).alias("text"))
        .select("example", "toxic", text_bytes())
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int"))
    )


def _build_feature_column(lexicon: Lexicon) -> Column:
    return map_texts(
        lambda: partial(_lists, Featurizer(*lexicon)), "ARRAY<DOUBLE>", text_bytes()
    )


def _lists(featurizer: Featurizer, texts: pa.Array) -> pa.Array:
    return list_array(
        featurizer(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )


def _predict_uncalibrated(
    featurized: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(featurized).withColumn(
        "raw", vector_to_array("probability")[1]
    )
