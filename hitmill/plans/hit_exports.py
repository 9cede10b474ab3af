"""Exports of stored hits: anonymized, sampled by visitor, or batched for replay into another tracker."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.addresses import to_address_key, mask_address
from hitmill.functions.text import composite_key
from hitmill.functions.urls import strip_query_and_fragment
from hitmill.functions.values import epoch_seconds, integer_divide
from hitmill.operators.batches import DEFAULT_BATCH_SIZE, assign_batches, build_payloads
from hitmill.operators.hits import with_day
from hitmill.operators.ordering import OrderedGroups, running_sum
from hitmill.schema import HIT_FIELDS, VISITOR_KEY
from hitmill.storage.files import write_parquet

# Number of consecutive batches in each replay file.
BATCHES_PER_VOLUME = 64

# Sorts after any valid epoch timestamp.
_MAX_SENTINEL = 2**62


def anonymize_hits(hits: DataFrame, secret: bytes) -> DataFrame:
    """Mask IP addresses, drop query strings, user agents and cities, and add a pseudonym per visitor and day."""
    if not secret:
        raise ValueError(
            "pseudonyms need a secret, or they can be reversed by guessing"
        )
    pseudonym = _hmac_sha256(
        hits.sparkSession,
        secret,
        composite_key(*VISITOR_KEY, F.col("day").cast("string")),
    )
    return with_day(hits.withColumn("address", to_address_key(F.col("cip")))).select(
        "hit_id",
        "idsite",
        "cdt",
        "country",
        mask_address(F.col("address")).alias("masked_ip"),
        strip_query_and_fragment(F.col("url")).alias("page"),
        strip_query_and_fragment(F.col("urlref")).alias("referrer_page"),
        pseudonym.alias("visitor_key"),
    )


def export_anonymized(hits: DataFrame, secret: bytes, folder: str) -> DataFrame:
    """Write only the output of `anonymize_hits` to a new folder and return the written data."""
    return write_parquet(anonymize_hits(hits, secret), folder)


def _hmac_sha256(spark: SparkSession, secret: bytes, message: Column) -> Column:
    """Compute HMAC-SHA256 (RFC 2104). The key is passed as data, as a literal would leak into plans and event logs."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    padded_keys = {
        name: [bytes(byte ^ pad for byte in key)]
        for name, pad in (("inner", 0x36), ("outer", 0x5C))
    }
    keys = spark.createDataFrame(pa.table(padded_keys))
    inner_hash = F.unhex(
        F.sha2(F.concat(keys.select("inner").scalar(), message.cast("binary")), 256)
    )
    return F.sha2(F.concat(keys.select("outer").scalar(), inner_hash), 256)


def sample_by_visitor(
    hits: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all hits for a fraction of visitors. Sampling depends only on the visitor key and the seed."""
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), composite_key(*VISITOR_KEY)), F.lit(2**40)
    )
    return hits.filter(hash_bucket < int(fraction * 2**40))


def export_in_time_order(
    hits: DataFrame, folder: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Write each site's hits as bulk requests in time order, and return one summary row per batch.

    Line k of the file in `idsite=S/volume=V` is batch `V * BATCHES_PER_VOLUME + k` of site S.
    Hits without a valid timestamp sort last.
    """
    instant = F.col("instant")
    timestamped = hits.select(
        "hit_id",
        *HIT_FIELDS,
        F.coalesce(epoch_seconds(F.col("cdt")), F.lit(_MAX_SENTINEL)).alias("instant")
    )
    ordered = OrderedGroups.in_ranges(timestamped, ["idsite"], ["instant", "hit_id"])
    batched = assign_batches(
        ordered.with_columns(hit_no=running_sum(F.lit(1))).rows, batch_size
    )

    partition_columns = ["idsite", "volume"]
    by_volume = batched.withColumn(
        "volume", integer_divide(F.col("batch_no"), BATCHES_PER_VOLUME)
    ).repartition(*partition_columns)
    payloads = build_payloads(by_volume, partition_columns).sortWithinPartitions(
        *partition_columns, "batch_no"
    )
    payloads.select(*partition_columns, "body").write.partitionBy(
        *partition_columns
    ).text(folder)

    return batched.groupBy("idsite", "batch_no").agg(
        F.count("*").alias("n_hits"),
        F.min_by("hit_id", "hit_no").alias("first_hit_id"),
        F.max_by("hit_id", "hit_no").alias("last_hit_id"),
        F.timestamp_seconds(F.min(F.when(instant < _MAX_SENTINEL, instant))).alias(
            "first_time"
        ),
        F.timestamp_seconds(F.max(F.when(instant < _MAX_SENTINEL, instant))).alias(
            "last_time"
        ),
    )
