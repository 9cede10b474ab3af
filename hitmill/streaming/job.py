"""Base class for streaming jobs, with one folder for tables and checkpoint, and exactly-once micro-batch writes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitmill.storage.scratch import scratch_scope
from hitmill.storage.table import StoredTable

# Process all available data, then stop. Pass {"processingTime": "1 minute"} instead to keep running.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}


class StreamJob:
    """A streaming job that applies `transform` and writes each micro-batch with `store`.

    After a failure, Spark retries the unfinished micro-batch with the same batch ID. `store`
    passes a load ID derived from it to each table, which makes the writes idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Jobs with multiple inputs take one argument per stream."""
        return stream_df

    def store(self, micro_batch_df: DataFrame, load_id: str) -> None:
        """Write one micro-batch of the transformed stream."""
        raise NotImplementedError

    def start(
        self,
        *stream_dfs: DataFrame,
        trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start the job, or resume it from the checkpoint in its folder."""
        writer = (
            self.transform(*stream_dfs)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._take)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def table(
        self, name: str, schema: str, partition_by: str | None = None, **options
    ) -> StoredTable:
        """Return a table stored under the job's folder."""
        return StoredTable(
            self.spark, f"{self.folder}/{name}", schema, partition_by, **options
        )

    def _take(self, micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(micro_batch_df, f"increment-{micro_batch_id}")
