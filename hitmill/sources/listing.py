"""Distributed listing of files, folders and glob patterns. Executors traverse one directory level at a time.

File names are kept as bytes to avoid decoding errors, and a failure affects only the entry that caused it.
"""

import codecs
import fnmatch
import functools
import glob
import hashlib
import itertools
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hitmill.sources.reading import READ_ERRORS, can_decompress, read_file_boundaries
from hitmill.storage import files
from hitmill.storage.on_executors import (
    list_entries,
    get_file_type,
    resolve_location,
    get_file_status,
)
from hitmill.storage.scratch import materialize

_PATH_FIELDS = {"path": pa.string(), "location": pa.binary(), "problem": pa.string()}

# `is_open` marks entries still to be expanded: an input path, or a folder whose next levels must match `patterns`.
_ENTRY_SCHEMA = pa.schema(
    _PATH_FIELDS | {"is_open": pa.bool_(), "patterns": pa.list_(pa.binary())}
)

_FILE_SCHEMA = pa.schema(
    _PATH_FIELDS
    | dict.fromkeys(
        ("stamp", "edition", "first_line", "size", "ended_bytes", "modified_ms"),
        pa.int64(),
    )
    | dict.fromkeys(("has_order_mark", "is_unended"), pa.bool_())
)

_ROWS_PER_BATCH = 10_000


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    r"""Return a materialized listing with `path`, `location`, `size`, `modified_ms`, `has_order_mark` and `is_unended`.

    Each path is a file or a folder, which is listed recursively. Otherwise it is treated as a glob
    whose `*`, `?` and `[...]` match within one path segment. A path with no matches, or an entry that
    cannot be listed or opened, produces a row with `problem` set. Files matched more than once are deduplicated.

    `stamp` uniquely identifies a file and is stable until the file is modified, touched or renamed. `edition`
    also survives a rename if the file system supports it. `path` is for display: non-UTF-8 bytes are
    shown as `\xHH`. To pass such a file name in, use surrogate escapes, as `os.fsdecode` does.

    `first_line` is a hash that is stable when a log is appended to or moved. For `ended_bytes`, see `FileBoundaries`.
    """
    root = files.qualify_path(spark, "/").rstrip("/")
    working_dir = files.qualify_path(spark, ".")

    def make_input_entry(path: str) -> dict:
        has_scheme = re.match("[A-Za-z][A-Za-z0-9+.-]*:/", path)
        location = (
            root + path
            if path.startswith("/")
            else path if has_scheme else f"{working_dir}/{path}"
        )
        return {
            "path": _decode_for_display(_encoded(path)),
            "location": _encoded(location),
            "is_open": True,
        }

    pending_df = spark.createDataFrame(
        pa.Table.from_pylist([*map(make_input_entry, paths)], _ENTRY_SCHEMA)
    )
    level_dfs = []
    pending_count = len(paths)
    file_count = 0
    while pending_count or not level_dfs:
        level_dfs.append(
            materialize(
                parallel_flat_map(
                    pending_df, pending_count, _expand_entry, _ENTRY_SCHEMA
                ),
                "listing",
            )
        )
        pending_df = level_dfs[-1].where("is_open")
        pending_count, entry_count = (
            level_dfs[-1].agg(F.count_if("is_open"), F.count("*")).first()
        )
        file_count += entry_count - pending_count
    leaf_entries_df = functools.reduce(DataFrame.union, level_dfs).where(
        ~F.col("is_open")
    )
    metadata_df = parallel_flat_map(
        leaf_entries_df.select(*_PATH_FIELDS), file_count, _inspect_entry, _FILE_SCHEMA
    )
    deduped_df = metadata_df.groupBy("stamp").agg(
        F.min(F.struct(*metadata_df.columns)).alias("file")
    )
    return materialize(deduped_df.select("file.*"), "files")


def find_changed_files(
    files_df: DataFrame, file_count: int, decompress: bool = False
) -> DataFrame:
    """Return the `file_id` of files that changed since listing or, if `decompress` is set, fail to decompress."""

    def emit_if_changed(file: dict) -> list[dict]:
        try:
            is_unchanged = (
                stable_hash(get_file_status(file["location"]).version) == file["stamp"]
            )
        except READ_ERRORS:
            is_unchanged = False
        return (
            []
            if is_unchanged and (not decompress or can_decompress(file["location"]))
            else [file]
        )

    return parallel_flat_map(
        files_df.select("file_id", "location", "stamp"),
        file_count,
        emit_if_changed,
        pa.schema({"file_id": "int64"}),
    )


def parallel_flat_map(
    df: DataFrame,
    row_count: int,
    func: Callable[[dict], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Flat-map `func` over the rows. Each call is slow, so repartition across all cores, up to `row_count` tasks."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        while output_rows := [*itertools.islice(results, _ROWS_PER_BATCH)]:
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    num_partitions = max(
        min(row_count, df.sparkSession.sparkContext.defaultParallelism), 1
    )
    return df.repartition(num_partitions).mapInArrow(
        map_batches, from_arrow_schema(schema)
    )


def _expand_entry(row: dict) -> Iterator[dict]:
    path = row["path"]
    location = row["location"]
    patterns = row["patterns"]
    try:
        yield from (
            _resolve_path(path, location)
            if patterns is None
            else _children(path, location, patterns)
        )
    except READ_ERRORS as exc:
        yield _make_leaf_entry(path, location, str(exc))


def _resolve_path(path: str, location: bytes) -> Iterable[dict]:
    """Resolve an input path to listing entries, treating it as a file, a folder or a glob."""
    if path and (file_type := get_file_type(location)) != FileType.NotFound:
        return (
            _children(path, location, [])
            if file_type == FileType.Directory
            else [_make_leaf_entry(path, location)]
        )
    segments = path.split("/")
    if glob_depth := next(
        (
            len(segments) - index
            for index, segment in enumerate(segments)
            if glob.has_magic(segment)
        ),
        0,
    ):
        folder, *patterns = location.rsplit(b"/", glob_depth)
        entries = _children(
            "/".join([*segments[:-glob_depth], ""]),
            folder + b"/",
            [*filter(None, patterns)],
        )
        if first_entry := next(entries, None):
            return itertools.chain([first_entry], entries)
    return [_make_leaf_entry(path, location, "no such file")]


def _children(path: str, location: bytes, patterns: list[bytes]) -> Iterator[dict]:
    for name, is_folder in list_entries(location):
        if patterns and not fnmatch.fnmatchcase(
            _decode_name(name), _decode_name(patterns[0])
        ):
            continue
        entry = _make_leaf_entry(
            posixpath.join(path, _decode_for_display(name)),
            posixpath.join(location, name),
        )
        # Skip symlinks to ancestor folders, which would cause an infinite loop.
        if is_folder and not (resolve_location(location) + b"/").startswith(
            resolve_location(entry["location"]) + b"/"
        ):
            yield entry | {"is_open": True, "patterns": patterns[1:]}
        elif not is_folder and len(patterns) <= 1:
            yield entry


def _make_leaf_entry(
    path: str, location: bytes, error_message: str | None = None
) -> dict:
    return {
        "path": path,
        "location": location,
        "problem": error_message,
        "is_open": False,
    }


def _inspect_entry(entry: dict) -> list[dict]:
    error_message = entry["problem"]
    if error_message is None:
        try:
            folder, name = posixpath.split(entry["location"])
            return [
                entry
                | _read_file_metadata(posixpath.join(resolve_location(folder), name))
            ]
        except READ_ERRORS as exc:
            error_message = str(exc)
    return [
        entry | {"stamp": stable_hash(entry["path"].encode()), "problem": error_message}
    ]


def _read_file_metadata(location: bytes) -> dict:
    status = get_file_status(location)
    head, is_unterminated, terminated_bytes = read_file_boundaries(
        location, status.size
    )
    return {
        "location": location,
        "stamp": stable_hash(status.version),
        "edition": stable_hash(status.edition + head),
        "first_line": stable_hash(head.partition(b"\n")[0]),
        "size": status.size,
        "ended_bytes": terminated_bytes,
        "modified_ms": status.modified_ms,
        "has_order_mark": head.startswith(codecs.BOM_UTF8),
        "is_unended": is_unterminated,
    }


def stable_hash(data: bytes) -> int:
    """Return a hash that fits in a bigint and is deterministic across machines."""
    return int.from_bytes(hashlib.sha256(data).digest()[:8]) >> 1


def _encoded(name: str) -> bytes:
    return name.encode(errors="surrogateescape")


def _decode_name(name: bytes) -> str:
    return name.decode(errors="surrogateescape")


def _decode_for_display(name: bytes) -> str:
    return name.decode(errors="backslashreplace")
