"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
corpus tables. All stages except the last preserve their input columns. Null text is treated as
empty, a null id is treated as a regular id, and empty input produces empty output.
"""

import functools

from pyspark.sql import DataFrame, SparkSession

from hitmill.llm.decontamination import drop_contaminated, split_answers
from hitmill.llm.near_duplicates import drop_near_duplicates
from hitmill.llm.packing import PackingConfig, pack_documents
from hitmill.llm.secrets import redact_secrets
from hitmill.llm.tables import read_table, read_text_table
from hitmill.llm.toxicity import drop_toxic, fit_toxicity
from hitmill.storage.scratch import materialize_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    model = fit_toxicity(
        read_text_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, split_answers(read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, without dropping any documents."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids."""
    # Earlier stages have filled the executor heaps, leaving less memory than usual for Python workers.
    return pack_documents(
        docs,
        packing=PackingConfig(
            pool_bytes=2 << 20, remembered_words=180_000, release_memory=True
        ),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet for the next stage."""
    df = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize_and_clean_up(
            spark, name, functools.partial(stage, spark, df, sf_dir)
        )
    return df
