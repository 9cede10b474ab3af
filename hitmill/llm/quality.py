"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.kernel_ridge import CalibratedRidge, FourierFeatures
from hitmill.llm.labels import get_training_labels
from hitmill.llm.text_statistics import STATISTICS, text_statistics
from hitmill.storage.scratch import materialize


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Hyperparameters of the quality model. The kernel bandwidth is measured in standard deviations."""

    features: int = 256
    bandwidth: float = math.sqrt(len(STATISTICS))
    penalty: float = 0.05
    seed: int = 0


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and text statistics (`inputs`), materialized so the texts are scanned only once."""
    return materialize(
        docs.select("doc_id", text_statistics("text").alias("inputs")),
        "text-statistics",
    )


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> CalibratedRidge:
    """Fit a `quality` model on the labelled documents that are not held out. Feature scaling uses all documents."""
    feature_cols = [F.col("inputs")[i] for i in range(len(STATISTICS))]
    moments = features_df.agg(
        F.array(*map(F.avg, feature_cols)), F.array(*map(F.stddev_pop, feature_cols))
    ).first()
    means, stddevs = np.nan_to_num(np.array(moments, float))
    feature_map = FourierFeatures.draw(
        means, stddevs, config.features, config.bandwidth, config.seed
    )
    training_df = materialize(
        features_df.join(get_training_labels(labels, "quality"), "doc_id"),
        "quality-examples",
    )
    return CalibratedRidge.fit(training_df, feature_map, config.penalty)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its text would be labelled high quality.

    Null texts are scored as empty strings, and duplicate rows are each scored. Without usable
    labels every score is 0.5. Other columns are ignored, and empty input yields empty output.
    """
    features_df = extract_document_features(docs)
    return features_df.select(
        "doc_id",
        fit_quality_model(features_df, labels, config)
        .probability("inputs")
        .alias("score"),
    )
