"""Train/test split of labeled documents for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(fold: int = 0) -> Column:
    """Return whether `doc_id` hashes to the given fold, one of five deterministic folds. False for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def get_training_labels(labels_df: DataFrame, label_column: str) -> DataFrame:
    """Return one `label` from 0 to 1 for each `doc_id` that is not held out.

    Nulls are dropped, and multiple labels for the same document are averaged.
    """
    valid_df = labels_df.select(
        "doc_id", F.col(label_column).cast("double").alias("label")
    ).dropna()
    return (
        valid_df.filter(~is_held_out())
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
