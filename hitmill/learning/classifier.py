"""Train, evaluate, save and load binary classifiers."""

import json
import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.storage import files

logger = logging.getLogger(__name__)

DEFAULT_SCORE = 0.5

Model = TypeVar("Model")


@dataclass(frozen=True)
class Classifier:
    """Binary classifier for rows with a `features` vector. Without a model, every score is `DEFAULT_SCORE`."""

    model: PipelineModel | None

    @classmethod
    def train(cls, estimator: Estimator, train_df: DataFrame) -> Self:
        """Fit on `features` and a boolean `label`. No model is trained unless both classes are present."""
        if min(_count_labels(train_df)) == 0:
            return cls(None)
        return cls(
            PipelineModel(
                [
                    estimator.fit(
                        train_df.select("features", F.col("label").cast("double"))
                    )
                ]
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a classifier written by `save`."""
        is_trained = json.loads(files.read_text(spark, f"{model_dir}/report.json"))[
            "trained"
        ]
        return cls(PipelineModel.load(f"{model_dir}/model") if is_trained else None)

    def save(self, spark: SparkSession, model_dir: str, metrics: dict) -> None:
        """Write the model to a new directory, with its holdout metrics in `report.json`."""
        if self.model:
            self.model.save(f"{model_dir}/model")
        report = {"trained": self.model is not None, **metrics}
        files.publish_text(spark, f"{model_dir}/report.json", json.dumps(report))
        logger.info("Saved a model to %s: %s", model_dir, report)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace `features` with `score`, the predicted probability of the positive class."""
        passthrough_columns = df.drop("features").columns
        if self.model is None:
            return df.select(*passthrough_columns, F.lit(DEFAULT_SCORE).alias("score"))
        return self.model.transform(df).select(
            *passthrough_columns, vector_to_array("probability")[1].alias("score")
        )


def fit_in_parallel(
    spark: SparkSession, fit: Callable[[int], Model], variants: Iterable[int]
) -> list[Model]:
    """Fit several models concurrently. A single fit is a series of small jobs that underutilizes the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), variant)
            for variant in variants
        ]
        return [future.result() for future in futures]


def evaluate_holdout(scored_df: DataFrame) -> dict:
    """Return the ROC AUC of `score` against `label`, with the counts of positive and negative examples."""
    positives, negatives = _count_labels(scored_df)
    roc_auc = None
    if positives and negatives:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        roc_auc = evaluator.evaluate(
            scored_df.select("score", F.col("label").cast("double"))
        )
    return {"positives": positives, "negatives": negatives, "area_under_roc": roc_auc}


def _count_labels(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(F.count_if("label"), F.count_if(~F.col("label"))).first())
