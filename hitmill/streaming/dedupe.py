"""Deduplicate a stream of requests, regardless of how often or how late duplicates arrive."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.text import fingerprint, composite_key
from hitmill.operators.projection import with_computed
from hitmill.schema import LOG_FIELDS, build_string_ddl
from hitmill.streaming.job import StreamJob


class RequestDeduplicator(StreamJob):
    """Appends the first occurrence of each combination of the 17 log fields to `requests`.

    The state store holds a 16-byte fingerprint per request, which the recommended settings keep on disk.
    A `horizon` such as "14 days" sets a watermark that expires fingerprints that long after they were received.
    """

    def __init__(self, spark: SparkSession, folder: str, horizon: str | None = None):
        super().__init__(spark, folder)
        self._horizon = horizon
        self.requests = self.table("requests", build_string_ddl(LOG_FIELDS))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        key = fingerprint(composite_key(*LOG_FIELDS))
        keyed_df = _deduplicate_within_batches(
            with_computed(stream_df.select("received_at", *LOG_FIELDS), key=key)
        )
        if self._horizon:
            return keyed_df.withWatermark(
                "received_at", self._horizon
            ).dropDuplicatesWithinWatermark(["key"])
        return keyed_df.dropDuplicates(["key"])

    def store(self, batch_df: DataFrame, load: str) -> None:
        if self.requests.has_load(load):
            # The state store is only updated if every row of the micro-batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.requests.append(batch_df, load)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Keep one row per `key` within each Arrow batch.

    Streaming deduplication has no map-side aggregation, so all duplicates of a hot key would be
    shuffled to one task. This reduces that skew by a factor of about 10,000. Only the keys are sent
    to Python, and at least one row per key is kept even if a retried task has different batch boundaries.
    """

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        # Dictionary encoding assigns indices in order of first appearance, so a new key raises the running maximum.
        running_max = np.maximum.accumulate(keys.dictionary_encode().indices.to_numpy())
        return pa.array(np.diff(running_max, prepend=-1) > 0)

    return df.filter(
        F.arrow_udf(is_first_occurrence, "boolean").asNondeterministic()("key")
    )
