"""Pack documents into full training sequences with balanced compute cost.

With attention masked at document boundaries, a piece of n tokens costs about n + n^2 / (6 * hidden size).
Each training step waits for its slowest sequence, so long pieces should be mixed with short ones.

Documents are packed within their partition, in pools of a few megabytes. As a result, no text or
tokens are shuffled, memory is bounded, and padding is a fraction of a percent at any scale.
"""

import heapq
import os
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hitmill.llm.arrays import to_list_array
from hitmill.llm.texts import chunk_slices, use_small_batches, whole_text
from hitmill.llm.tokens import Encoder

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "cost": pa.float64(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence, model and memory settings for packing."""

    capacity: int = 2048
    end_of_document: int = 1
    hidden_size: int = 1024
    # Gaps smaller than this are left as padding rather than filled with a tiny document fragment.
    smallest_cut: int = 8
    # Bytes of text packed together in one pool. A task needs roughly 20 times this much memory.
    pool_bytes: int = 8 << 20
    # Size of each task's word-to-token-ids cache. A smaller cache saves memory but is slower.
    remembered_words: int = 1_000_000
    # Whether to release unused memory to the OS after each pool. Reallocating it is slow.
    release_memory: bool = False

    def cost(self, length: int) -> float:
        """Return the compute cost of a piece, in units of one token's pass through the dense layers."""
        return length + length**2 / (6 * self.hidden_size)


class Piece(NamedTuple):
    """Tokens `start` to `start + length` of the document at index `document` in a pool."""

    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    packing: PackingConfig = PackingConfig(),
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Every token belongs to exactly one piece.

    Each row has `doc_id`, `start`, `length`, `doc_tokens` (the token count of the whole document),
    `sequence_id`, `offset` within that sequence, `cost`, `ids_crc32` (over the token ids as little-endian
    32-bit integers) and, if `with_ids` is set, `ids`. Sequence ids are unique but not consecutive.

    A null or empty text yields only the end-of-document token. Each row is a separate document, even
    if its id is null or duplicated. Other columns are ignored, and empty input yields empty output. The
    tokenizer defaults to `byte_bpe_50k.json` in `$TOKENIZER_DIR` and need not exist on executors.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text("utf-8")
    schema = (
        _PIECES_SCHEMA.append(pa.field("ids", pa.list_(pa.int32())))
        if with_ids
        else _PIECES_SCHEMA
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence_count = None, 0
        eod_token = np.array([packing.end_of_document], "<u4")
        for pool in _rebatch_into_pools(batches, packing.pool_bytes):
            encoder = encoder or Encoder(tokenizer_json, packing.remembered_words)
            tokens = [
                np.concatenate([ids, eod_token]) for ids in encoder.encode(pool["text"])
            ]
            sequences = pack_balanced([*map(len, tokens)], packing)
            first_sequence_id = (pool["partition"][0].as_py() << 32) + sequence_count
            yield _build_pieces_batch(
                sequences, first_sequence_id, pool["doc_id"], tokens, packing, schema
            )
            sequence_count += len(sequences)
            if packing.release_memory:
                pa.default_memory_pool().release_unused()

    use_small_batches(docs.sparkSession)
    # Sort so that a retried task produces the same sequences regardless of input row order.
    input_df = docs.select(
        F.col("doc_id").cast("bigint"), whole_text("text").alias("text")
    )
    sorted_df = input_df.sortWithinPartitions(F.xxhash64("doc_id"), "text").withColumn(
        "partition", F.spark_partition_id()
    )
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(schema))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its concatenated `ids` and piece start `offsets`. Pieces must include `ids`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


@dataclass(order=True)
class _Sequence:
    cost: float
    number: int
    room: int
    pieces: list[Piece] = field(default_factory=list)


def pack_balanced(lengths: Sequence[int], packing: PackingConfig) -> list[list[Piece]]:
    """Pack documents of the given lengths into cost-balanced sequences.

    Long documents fill whole sequences first. Starting from the minimum number of sequences, the remainders
    are then assigned, longest first, to the lowest-cost sequence with enough space. A piece that fits nowhere
    is split to fill the largest gap. Ties go to the earlier document and the earlier sequence.
    """
    capacity = packing.capacity
    full_sequences = []
    pending = []
    for doc_index, length in enumerate(lengths):
        remainder = length % capacity
        full_sequences += (
            [Piece(doc_index, start, capacity)]
            for start in range(0, length - remainder, capacity)
        )
        if remainder:
            heapq.heappush(
                pending, (-remainder, Piece(doc_index, length - remainder, remainder))
            )

    min_sequences = -(-sum(piece.length for _, piece in pending) // capacity)
    sequences = [_Sequence(0.0, index, capacity) for index in range(min_sequences)]
    # Piece lengths never increase, so a sequence moves from `too_full` to `available` once the next piece fits.
    available, too_full = list(sequences), []
    while pending:
        _, piece = heapq.heappop(pending)
        while too_full and -too_full[0][0] >= piece.length:
            heapq.heappush(available, heapq.heappop(too_full)[1])
        if available:
            sequence = heapq.heappop(available)
        elif -too_full[0][0] >= max(packing.smallest_cut, 1):
            _, sequence = heapq.heappop(too_full)
            tail = Piece(
                piece.document,
                piece.start + sequence.room,
                piece.length - sequence.room,
            )
            heapq.heappush(pending, (-tail.length, tail))
            piece = piece._replace(length=sequence.room)
        else:
            sequences.append(sequence := _Sequence(0.0, len(sequences), capacity))
        sequence.pieces.append(piece)
        sequence.room -= piece.length
        sequence.cost += packing.cost(piece.length)
        heapq.heappush(too_full, (-sequence.room, sequence))
    return full_sequences + [sequence.pieces for sequence in sequences]


def _rebatch_into_pools(
    batches: Iterable[pa.RecordBatch], pool_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a partition's rows into batches of approximately `pool_bytes` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], max(pool_bytes // 16, 1)):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= pool_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_pieces_batch(
    sequences: list[list[Piece]],
    first_sequence_id: int,
    doc_ids: pa.Array,
    tokens: list[np.ndarray],
    packing: PackingConfig,
    schema: pa.Schema,
) -> pa.RecordBatch:
    doc_id_list = doc_ids.to_pylist()
    rows = []
    token_slices = []
    for sequence_id, pieces in enumerate(sequences, first_sequence_id):
        offset = 0
        for doc_index, start, length in pieces:
            token_slices.append(tokens[doc_index][start : start + length])
            crc_and_doc_tokens = zlib.crc32(token_slices[-1]), len(tokens[doc_index])
            rows.append(
                (
                    doc_id_list[doc_index],
                    start,
                    length,
                    *crc_and_doc_tokens,
                    sequence_id,
                    offset,
                    packing.cost(length),
                )
            )
            offset += length
    columns = [*map(list, zip(*rows, strict=True))]
    if "ids" in schema.names:
        columns.append(
            to_list_array(
                np.concatenate(token_slices).astype(np.int32), [*map(len, token_slices)]
            )
        )
    return pa.record_batch(columns, schema=schema)
