"""Split hits into fixed-size batches and encode each batch as a bulk request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.values import integer_divide
from hitmill.operators.files import with_line_bucket
from hitmill.operators.ordering import OrderedGroups, running_sum
from hitmill.schema import HIT_FIELDS

DEFAULT_BATCH_SIZE = 600


def validate_batch_size(size: int) -> int:
    """Return the batch size, or raise `ValueError` if it is less than 1."""
    if size < 1:
        raise ValueError(f"the batch size must be at least 1, not {size}")
    return size


def batch_count(hit_count: Column, size: int | Column) -> Column:
    """Return the number of batches needed for `hit_count` hits."""
    return integer_divide(hit_count + size - 1, size)


def number_file_hits(hits: DataFrame) -> DataFrame:
    """Add `hit_no`, the 1-based row number of each hit within its file, in line order."""
    ordered_hits = OrderedGroups.sliced_by(
        with_line_bucket(hits), ["file_id"], ["line_no"], "stretch"
    )
    return ordered_hits.with_columns(hit_no=running_sum(F.lit(1))).rows


def assign_batches(numbered_hits: DataFrame, size: int | Column) -> DataFrame:
    """Add a 0-based `batch_no` and a 1-based `batch_pos`, both derived from `hit_no`."""
    size = size if isinstance(size, Column) else validate_batch_size(size)
    offset = F.col("hit_no") - 1
    return numbered_hits.withColumns(
        {
            "batch_no": integer_divide(offset, size),
            "batch_pos": (offset % size + 1).cast("int"),
        }
    )


def build_payloads(
    batched_hits: DataFrame, keys: Sequence[str], **extra_aggregates: Column
) -> DataFrame:
    """Return one row per key and `batch_no`, with `n_hits`, the given aggregates, the JSON `body` and `size_kb`.

    The body has a single key, `requests`. The token is added only when the request is posted.
    """
    hit_json = F.to_json(F.struct(*HIT_FIELDS), {"ignoreNullFields": "false"})
    sorted_json = F.sort_array(F.collect_list(F.struct("batch_pos", "_json")))["_json"]
    body = F.concat(F.lit('{"requests":['), F.array_join(sorted_json, ","), F.lit("]}"))
    aggregates = {"n_hits": F.count("*"), **extra_aggregates, "body": body}
    batches = batched_hits.withColumn("_json", hit_json).groupBy(*keys, "batch_no")
    return with_payload_size(
        batches.agg(*(column.alias(name) for name, column in aggregates.items()))
    )


def with_payload_size(batches: DataFrame) -> DataFrame:
    """Add `size_kb`, the UTF-8 size of the body in kilobytes (1000 bytes)."""
    return batches.withColumn("size_kb", F.octet_length("body") * 0.001)


def encode_file_batches(
    batched_hits: DataFrame, keys: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Apply `build_payloads` to file hits, adding each batch's line range and the file's running hit count."""
    return build_payloads(
        batched_hits,
        keys,
        first_line=F.min("line_no"),
        last_line=F.max("line_no"),
        submitted_so_far=F.max("hit_no"),
    )


def build_file_payloads(
    hits: DataFrame, size: int | Column, keys: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Build bulk requests from each file's hits in line order. Only a file's last batch may be partial."""
    return encode_file_batches(assign_batches(number_file_hits(hits), size), keys)
