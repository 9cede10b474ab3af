"""Python reader for the few files that Spark's text source rejects, alters, fails on or cannot read from an offset."""

import contextlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hitmill.storage.on_executors import open_file

# Maps compressed file extensions to Arrow codec names.
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}

READ_ERRORS = (OSError, ValueError, pa.ArrowException)

FILE_REPLACED_MESSAGE = "the file has been cut or replaced since it was listed"

_HEAD_BYTES = 4096
_TAIL_BYTES = 64 << 10
_BLOCK_BYTES = 4 << 20
_LINE_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "count": pa.int64(),
        "line": pa.binary(),
        "read_error": pa.string(),
    }
)


class FileBoundaries(NamedTuple):
    """The first bytes of a file's content, and whether its last line is unterminated.

    `ended_bytes` is the offset just past the last line terminator. It is only set if the file is uncompressed
    and that terminator is an LF near the end of the file.
    """

    head: bytes
    is_unended: bool
    ended_bytes: int | None


def is_compressed() -> Column:
    """Return whether a listed file's `location` has a compressed file extension."""
    return F.substring_index(F.col("location").cast("string"), ".", -1).isin(*_CODECS)


def read_whole_files(listed: DataFrame) -> DataFrame:
    """Read listed files into `file_id`, `position` and `line` rows, from `skipped_bytes` up to their listed size.

    A failure yields a row with a `read_error` instead of a line. If `last_line_waits` is set, the last line is omitted.
    """
    files_df = listed.select(
        "file_id", "location", "size", "skipped_bytes", "last_line_waits"
    )
    lines_df = files_df.mapInArrow(_read, from_arrow_schema(_LINE_SCHEMA))
    position = F.struct(
        F.lit("").alias("part"), F.lit(0).cast("bigint").alias("offset"), "count"
    ).alias("position")
    line = F.make_valid_utf8(F.col("line").cast("string")).alias("line")
    return lines_df.select("file_id", position, line, "read_error")


def read_file_boundaries(location: bytes, size: int) -> FileBoundaries:
    """Inspect a file's head and tail. A compressed file is no longer being written, so it counts as terminated."""
    with text_of(location, size) as stream:
        head = stream.read(_HEAD_BYTES)
    if _detect_codec(location):
        return FileBoundaries(head, False, None)
    with text_of(location, size, max(size - _TAIL_BYTES, 0)) as stream:
        _, line_feed, remainder = stream.read(_TAIL_BYTES).rpartition(b"\n")
    ended_bytes = (
        size - len(remainder) if line_feed and b"\r" not in remainder else None
    )
    return FileBoundaries(head, remainder[-1:] not in (b"", b"\r"), ended_bytes)


def can_decompress(location: bytes) -> bool:
    """Return False if a compressed file is truncated or corrupt at any point."""
    try:
        with text_of(location, 0) as stream:
            while stream.read(_BLOCK_BYTES):
                pass
    except READ_ERRORS:
        return False
    return True


def _detect_codec(location: bytes) -> str | None:
    return _CODECS.get(location.rpartition(b".")[2].decode(errors="replace"))


@contextlib.contextmanager
def text_of(location: bytes, size: int, start: int = 0) -> Iterator[pa.NativeFile]:
    """Open a stream from byte `start` up to `size`, or to the end of the decompressed content of a compressed file."""
    with open_file(location) as file:
        if file.size() < size:
            raise OSError(FILE_REPLACED_MESSAGE)
        codec = _detect_codec(location)
        with (
            pa.CompressedInputStream(file, codec)
            if codec
            else file.get_stream(start, size - start)
        ) as stream:
            for offset in range(0, start if codec else 0, _BLOCK_BYTES):
                stream.read(min(start - offset, _BLOCK_BYTES))
            yield stream


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (row.values() for batch in batches for row in batch.to_pylist())
    for file_id, location, size, skipped_bytes, skip_last_line in files:
        num_read = 0
        try:
            with text_of(location, size, skipped_bytes) as stream:
                for lines in _iter_line_blocks(stream, skip_last_line):
                    indices, errors = np.arange(
                        num_read, num_read + len(lines)
                    ), pa.nulls(len(lines), pa.string())
                    yield pa.record_batch(
                        [np.full_like(indices, file_id), indices, lines, errors],
                        schema=_LINE_SCHEMA,
                    )
                    num_read += len(lines)
        except READ_ERRORS as exc:
            yield pa.RecordBatch.from_pylist(
                [{"file_id": file_id, "count": num_read, "read_error": str(exc)}],
                _LINE_SCHEMA,
            )


def _iter_line_blocks(
    stream: pa.NativeFile, skip_last_line: bool
) -> Iterator[list[bytes]]:
    pending_chunks: list[bytes] = []
    while block := stream.read(_BLOCK_BYTES):
        # A trailing CR may be the first half of a CRLF, so carry it over to the next block.
        split_at = max(block.rfind(b"\n"), block.rfind(b"\r", 0, -1)) + 1
        if split_at:
            yield b"".join([*pending_chunks, block[:split_at]]).splitlines()
            pending_chunks = []
        pending_chunks.append(block[split_at:])
    yield b"".join(pending_chunks).splitlines()[: -1 if skip_last_line else None]
