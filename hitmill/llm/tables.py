"""Read the Parquet tables of a corpus with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.storage import files

_MIN_SPLIT_BYTES = 3 << 19

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # Raw web pages.
    "pages": "page_id bigint, url string, html string",
    # Evaluation items that must be excluded from training data.
    "benchmark": "item_id bigint, text string",
    # Chat conversations, one row per turn.
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if it is a single small file, since text processing costs far more than a shuffle."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) != 1:
        return df
    num_splits = files.size(spark, f"{data_dir}/{name}.parquet") // _MIN_SPLIT_BYTES
    return (
        df.repartition(min(num_splits, parallelism), df.columns[0])
        if 1 < num_splits < 4 * parallelism
        else df
    )
