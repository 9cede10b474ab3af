"""Replay historical data through a streaming job for backfills or testing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.storage import files
from hitmill.storage.scratch import new_scratch_path
from hitmill.streaming.job import StreamJob


class TableReplay:
    """Replay a table as a file stream, split into increments of roughly equal size by the `order` column."""

    def __init__(self, df: DataFrame, order: str, increments: int = 3):
        self._spark = df.sparkSession
        self._folder = new_scratch_path(self._spark, "replay")
        sort_key = F.col(order).cast("bigint")
        quantiles = F.array(*(F.lit(n / increments) for n in range(1, increments + 1)))
        boundaries = (
            df.agg(F.percentile_approx(sort_key, quantiles, 100)).first()[0] or []
        )
        increment_index = sum(
            ((sort_key > boundary).cast("int") for boundary in boundaries[:-1]),
            F.lit(0),
        )
        df.withColumn("increment", increment_index).write.partitionBy(
            "increment"
        ).parquet(f"{self._folder}/waiting")
        written_names = set(files.list_names(self._spark, f"{self._folder}/waiting"))
        self._waiting = [
            n for n in range(increments) if f"increment={n}" in written_names
        ]
        files.make_folder(self._spark, f"{self._folder}/arrived")
        reader = self._spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.parquet(f"{self._folder}/arrived")

    def advance(self) -> bool:
        """Move the next increment into the stream's source folder. Return False if none remain."""
        if not self._waiting:
            return False
        index = self._waiting.pop(0)
        files.move(
            self._spark,
            f"{self._folder}/waiting/increment={index}",
            f"{self._folder}/arrived/{index}",
        )
        return True


def backfill(job: StreamJob, *replays: TableReplay) -> None:
    """Run a job over all increments, stopping after each one and resuming from the checkpoint for the next."""
    while sum(replay.advance() for replay in replays):
        job.start(*(replay.stream for replay in replays)).awaitTermination()
