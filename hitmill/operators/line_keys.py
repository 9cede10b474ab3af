"""Three keying strategies for deduplicating log lines.

Each adds a 16-byte deduplication `key` and a clustering key, `shelf`. The clustering key is determined by
`key` and shared by neighbouring lines, so that they can be co-located in persistent state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.limits import BROADCAST_ROWS, HOT_GROUP_ROWS
from hitmill.operators.files import with_line_bucket
from hitmill.operators.ordering import OrderedGroups, running_sum, running_xor
from hitmill.operators.skew import HotKeys
from hitmill.storage.scratch import materialize

LINE_KEY = ["file_id", "line_no"]

# Columns that hold the accumulated hash of a sequence of lines.
HASH_CHAIN_COLUMNS = ("_high", "_low", "shelf")

_LINE_BUCKET_KEY = ["file_id", "stretch"]

# Length of an ISO 8601 timestamp truncated to the minute.
_MINUTE_PREFIX_LENGTH = 16

# A bitmap covers 2^8 line numbers, in words of 2^6 bits.
_BITMAP_BITS, _WORD_BITS = 8, 6


def key_by_line_number(lines_df: DataFrame) -> DataFrame:
    """Key lines by `file_id` and `line_no`. Requires stable file ids."""
    return lines_df.withColumns(
        {"key": _pack_key(*LINE_KEY), "shelf": F.col("file_id")}
    )


def key_by_hash_chain(
    lines_df: DataFrame,
    skipped_chain: Column | None = None,
    chains: DataFrame | None = None,
) -> DataFrame:
    """Key lines by their file's content up to and including the line, regardless of the file name.

    Expects all lines of each file, with the `digest` of their text. A key combines the digests up to its
    line, each hashed with its line number. They are combined with XOR, so every line bucket of a large file
    can be hashed independently and needs only the aggregate hashes of the preceding buckets.
    Likewise, a file's leading lines may be omitted if `skipped_chain` is a struct of their `HASH_CHAIN_COLUMNS`.
    Pass the materialized output of `compute_hash_chains` for these lines as `chains` to save a pass.
    """
    chains = (compute_hash_chains(lines_df) if chains is None else chains).filter(
        F.isnotnull("stretch")
    )
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_hash = F.struct(
        *(
            F.coalesce(F.bit_xor(name).over(preceding_window), F.lit(0)).alias(name)
            for name in HASH_CHAIN_COLUMNS
        )
    )
    bucketed_df = with_line_bucket(lines_df).join(
        chains.select(*_LINE_BUCKET_KEY, prefix_hash.alias("_before")), _LINE_BUCKET_KEY
    )
    ordered_groups = OrderedGroups(bucketed_df, _LINE_BUCKET_KEY, ["line_no"])
    chained_df = ordered_groups.with_columns(
        **{name: running_xor(line_hash) for name, line_hash in _links().items()}
    ).rows
    chained_df = chained_df.withColumns(
        {
            name: F.col(name).bitwiseXOR(F.col("_before")[name])
            for name in HASH_CHAIN_COLUMNS
        }
    )
    if skipped_chain is not None:
        chained_df = chained_df.withColumns(
            {
                name: F.col(name).bitwiseXOR(skipped_chain[name])
                for name in HASH_CHAIN_COLUMNS
            }
        )
    return chained_df.withColumn("key", _pack_key("_high", "_low")).drop(
        "_high", "_low", "_before", "digest"
    )


def compute_hash_chains(lines_df: DataFrame) -> DataFrame:
    """Compute `HASH_CHAIN_COLUMNS` per `file_id` and `stretch`. The results for one file can be combined with XOR."""
    return (
        with_line_bucket(lines_df)
        .groupBy(_LINE_BUCKET_KEY)
        .agg(
            *(F.bit_xor(line_hash).alias(name) for name, line_hash in _links().items())
        )
    )


def key_by_text_occurrence(lines_df: DataFrame) -> DataFrame:
    """Key lines by their text and its occurrence number within the file. Requires the text's `digest` and timestamp, `cdt`."""
    valid_df = lines_df.dropna(subset=[*LINE_KEY, "digest"])
    # A file's first lines are too few to form a hot key, so sampling can skip them, and with them all short files.
    tail_df = valid_df.filter(
        ~F.col("line_no").between(0, HOT_GROUP_ROWS.of(lines_df.sparkSession))
    )
    digest_groups = OrderedGroups.with_hot_groups_split(
        valid_df, HotKeys.find(tail_df, ["file_id", "digest"]), ["line_no"]
    )
    numbered_df = digest_groups.with_columns(_occurrence=running_sum(F.lit(1))).rows
    key = _pack_key(
        F.xxhash64("_occurrence", "digest"), F.xxhash64("digest", "_occurrence")
    )
    clustering_key = F.xxhash64(F.substring("cdt", 1, _MINUTE_PREFIX_LENGTH))
    return numbered_df.withColumns({"key": key, "shelf": clustering_key}).drop(
        "_occurrence", "digest"
    )


def deduplicate_by_key(keyed_df: DataFrame, *order_by: str) -> DataFrame:
    """Keep the first line for each `key`, with its `shelf` and `day`, ordering by `order_by` and then by file and line."""
    first_line = F.min(F.struct(*order_by, *LINE_KEY)).alias("first")
    return (
        keyed_df.groupBy("key", "shelf", "day")
        .agg(first_line)
        .select("key", "shelf", "day", "first.*")
    )


def semi_join_lines(df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the rows whose `file_id` and `line_no` appear in `selected_df`.

    The selection is encoded as one bit per line, so it can be broadcast long after a list of the lines would be
    too large, which avoids shuffling wide rows. Beyond that, rows are shuffle hash joined by block, without a sort.
    """
    word_count = 1 << (_BITMAP_BITS - _WORD_BITS)
    block = F.shiftright("line_no", _BITMAP_BITS).alias("_block")
    word_index = F.pmod(F.shiftright("line_no", _WORD_BITS), F.lit(word_count)).cast(
        "int"
    )
    bit_index = F.pmod("line_no", F.lit(1 << _WORD_BITS)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    words = F.array(
        *(F.bit_or(F.when(word_index == n, bit_mask)) for n in range(word_count))
    ).alias("_words")
    bitmaps_df = materialize(
        selected_df.groupBy("file_id", block).agg(words), "line-bitmaps"
    )
    join_hint = (
        "broadcast"
        if bitmaps_df.count() <= BROADCAST_ROWS.of(df.sparkSession)
        else "shuffle_hash"
    )
    candidates_df = df.select("*", block).join(
        bitmaps_df.hint(join_hint), ["file_id", "_block"]
    )
    return candidates_df.filter(
        F.bit_get(F.get("_words", word_index), bit_index) == 1
    ).select(df.columns)


def _links() -> dict[str, Column]:
    first_line_hash = F.when(F.col("line_no") == 1, F.xxhash64("digest")).otherwise(0)
    line_hashes = (
        F.xxhash64("line_no", "digest"),
        F.xxhash64("digest", "line_no"),
        first_line_hash,
    )
    return dict(zip(HASH_CHAIN_COLUMNS, line_hashes, strict=True))


def _pack_key(high: Column | str, low: Column | str) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in (high, low))))
