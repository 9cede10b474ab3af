"""Ridge regression with a Gaussian kernel, approximated by random Fourier features (Rahimi and Recht, 2007).

Training uses every row. Each task computes a partial sum of the normal equations, and only the total,
whose size depends solely on the number of features, is collected to the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.llm.arrays import list_array_to_matrix, matrix_to_list_array

# Raw scores are binned into this many buckets from 0 to 1 before calibration, which bounds the rows collected.
_CALIBRATION_STEPS = 500

# Z-scores are clipped to this magnitude. Otherwise the kernel would vanish for outliers and carry no signal.
_MAX_Z_SCORE = 4.0


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardized inputs."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        means: np.ndarray,
        stddevs: np.ndarray,
        num_features: int,
        bandwidth: float,
        seed: int,
    ) -> Self:
        """Sample `num_features` features, rounded up to an even number: a sine and a cosine per random frequency."""
        frequencies = np.random.default_rng(seed).normal(
            scale=1 / bandwidth, size=(len(means), -(-num_features // 2))
        )
        return cls(means, np.where(stddevs > 0, stddevs, 1.0), frequencies)

    @property
    def count(self) -> int:
        """The dimension of the feature vectors."""
        return 2 * self.frequencies.shape[1]

    def __call__(self, inputs: pa.ListArray) -> np.ndarray:
        z_scores = (
            list_array_to_matrix(inputs, len(self.means)) - self.means
        ) / self.deviations
        phases = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        return np.hstack([np.sin(phases), np.cos(phases)]) / np.sqrt(
            self.frequencies.shape[1]
        )


@dataclass(frozen=True)
class CalibratedRidge:
    """A fitted model. The isotonic curve through `knots` and `levels` maps raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    knots: np.ndarray
    levels: np.ndarray

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: FourierFeatures, penalty: float
    ) -> Self:
        """Fit on materialized rows of `inputs` and a `label` from 0 to 1. With no rows, every probability is 0.5.

        Calibration uses leave-one-out scores, which ridge regression provides in closed form, so it
        is not biased by overfitting and needs no holdout set.
        """
        base_rate = train_df.agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0]
        equations = compute_normal_equations(
            train_df.withColumn("label", F.col("label") - base_rate), features
        )
        # Avoid `inv`: OpenBLAS's threaded LU can deadlock in a process that has forked, as PySpark's has.
        inverse = np.linalg.pinv(
            equations[:, :-1] + penalty * np.eye(features.count), hermitian=True
        )
        weights = inverse @ equations[:, -1]

        @F.arrow_udf("double")
        def predict_leave_one_out(inputs: pa.Array, labels: pa.Array) -> pa.Array:
            vectors = features(inputs)
            leverage = (vectors @ inverse * vectors).sum(axis=1)
            return pa.array(
                (base_rate + vectors @ weights - leverage * labels.to_numpy())
                / (1 - leverage)
            )

        bucket = F.width_bucket(
            predict_leave_one_out("inputs", "label"),
            F.lit(0.0),
            F.lit(1.0),
            _CALIBRATION_STEPS,
        )
        bucket_stats = sorted(
            train_df.groupBy(bucket).agg(F.sum("label"), F.count("*")).collect()
        ) or [(0, base_rate, 1)]
        buckets, positives, counts = np.array(bucket_stats, float).T
        return cls(
            features,
            weights,
            base_rate,
            *fit_isotonic((buckets - 0.5) / _CALIBRATION_STEPS, positives, counts),
        )

    def probability(self, inputs: Column | str) -> Column:
        """Return the calibrated probability of label 1."""

        @F.arrow_udf("double")
        def predict(rows: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.base_rate + self.features(rows) @ self.weights,
                    self.knots,
                    self.levels,
                )
            )

        return predict(inputs)


def compute_normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the Gram matrix Z^T Z of all rows' feature vectors, with Z^T y appended as the last column."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compute_batch_equations(batch: pa.RecordBatch) -> np.ndarray:
            vectors = features(batch["inputs"])
            return vectors.T @ np.column_stack([vectors, batch["label"]])

        if np.ndim(total := sum(map(compute_batch_equations, batches))):
            yield pa.record_batch(
                {"row": np.arange(features.count), "sums": matrix_to_list_array(total)}
            )

    partial_sums_df = train_df.select("inputs", "label").mapInArrow(
        sum_partition, "row bigint, sums array<double>"
    )
    matrix = np.zeros((features.count, features.count + 1))
    for row, sums in (
        partial_sums_df.groupBy("row")
        .agg(Summarizer.sum(array_to_vector(F.col("sums"))))
        .collect()
    ):
        matrix[row] = sums.toArray()
    return matrix


def fit_isotonic(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on groups sorted by ascending score, returning each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for group in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * group[2] >= group[1] * pools[-1][2]:
            group = group + pools.pop()
        pools.append(group)
    score_sums, label_sums, sizes = np.array(pools).T
    return score_sums / sizes, label_sums / sizes
