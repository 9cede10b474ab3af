"""Write pages to WARC files with payload deduplication, and read WARC files into DataFrames.

Executors open the files directly through `pyarrow.fs`. A reader buffers a few megabytes, regardless of record size.
"""

import datetime
import itertools
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hitmill.llm.texts import chunk_slices, use_small_batches, whole_text
from hitmill.llm.warc_format import Record, encode_record, escape_uri, read_records
from hitmill.operators.skew import SkewedTable, join_lookup
from hitmill.storage import files
from hitmill.storage.on_executors import get_file_system
from hitmill.storage.scratch import materialize

# Smaller payloads are not deduplicated, because a reference would take more space than the payload.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

_BYTES_PER_BATCH = 8 << 20
_PAYLOAD_PART_FIELDS = ("payload", "payload_start")
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_start": pa.int64(),
        "is_last": pa.bool_(),
        "payload_bytes": pa.int64(),
        "payload_sha256": pa.string(),
        "problem": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime.datetime | None = None,
    file_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record for each row of `page_id`, `url` and `html`; return each file's `path`, `records` and `bytes`.

    Among duplicate payloads, the row with the lowest id is written as a response and the rest as revisits. Rows
    that tie for the lowest id are all responses, and null ids sort last. Null html becomes an empty payload,
    a null url becomes `about:blank`, other columns are ignored, and empty input produces no archive files.

    The returned manifest is also saved as `manifest` in the folder, and must not already exist. Use it
    to read the archives, because a failed task can leave an orphaned file that is not in the manifest.
    """
    date = f"{(captured_at or datetime.datetime.now()).astimezone(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"
    output_dir = files.qualify_path(pages.sparkSession, folder)
    files.make_folder(pages.sparkSession, output_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in chunk_slices(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        members = (_encode_page(row, date, compression_level) for row in rows)
        for first in members:
            path = f"{output_dir}/pages-{uuid.uuid4().hex}.warc.gz"
            yield pa.RecordBatch.from_pylist(
                [_write_warc_file(path, itertools.chain([first], members), file_bytes)]
            )

    use_small_batches(pages.sparkSession)
    manifest = _with_original_ids(pages).mapInArrow(
        write_partition, "path string, records bigint, bytes bigint"
    )
    return files.write_parquet(manifest, f"{output_dir}/manifest")


def read_warc(
    archives: DataFrame, with_payloads: bool = True, part_bytes: int = 16 << 20
) -> DataFrame:
    """Read the files listed in the `path` column, returning `path` and the fields of `warc_format.Record`.

    Payloads larger than about `part_bytes` are split across rows. If `with_payloads` is false, payloads
    are measured and verified but not returned, and each record is a single row.

    Corrupt data never fails the job: it produces a row with `problem` set, which is `unreadable` for a
    file that cannot be opened. Null paths are ignored and duplicate paths are read once.
    """
    schema = pa.schema(
        column
        for column in _RECORD_SCHEMA
        if with_payloads or column.name not in _PAYLOAD_PART_FIELDS
    )

    def read_file(path: str) -> Iterator[dict]:
        filesystem, fs_path = get_file_system(path)
        try:
            stream = filesystem.open_input_file(fs_path)
        except (FileNotFoundError, PermissionError):
            yield {"path": path, **vars(Record(problem="unreadable"))}
        else:
            with stream:
                parts = read_records(stream, part_bytes)
                yield from (
                    {"path": path, **vars(part)}
                    for part in parts
                    if with_payloads or part.is_last
                )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        for record in itertools.chain.from_iterable(map(read_file, paths)):
            buffer.append(record)
            buffered_bytes += len(record["payload"]) + 1024
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    # Path rows are tiny but expensive to process, so partition by file count instead of letting Spark size by bytes.
    paths = materialize(archives.select("path").dropna().distinct(), "archive-paths")
    return paths.repartition(max(paths.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index with the location and payload metadata of each response or revisit record.

    The columns are `page_id`, `payload_bytes`, `payload_digest` (unprefixed hex), `record_type`, `refers_to`,
    `url`, `path`, `offset` and `problem`. A revisit inherits the payload size and digest of the response
    it references, or gets the problem `missing_response` if no valid response was read.
    """

    def get_header(name: str) -> Column:
        return F.col("headers")[f"warc-{name}"]

    is_revisit = F.col("record_type").eqNullSafe("revisit")
    is_page = get_header("type").isin("response", "revisit") | F.isnotnull("problem")
    entries = records.where(F.col("is_last") & is_page).select(
        get_header("page-id").try_cast("bigint").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha256").alias("payload_digest"),
        get_header("type").alias("record_type"),
        F.coalesce(get_header("refers-to"), get_header("record-id")).alias("response"),
        get_header("target-uri").alias("url"),
        "path",
        "offset",
        "problem",
    )
    entries = materialize(entries, "archive-entries")
    payload_cols = ["payload_bytes", "payload_digest"]
    valid_responses = entries.where(~is_revisit & F.isnull("problem")).groupBy(
        "response", *payload_cols
    )
    revisits = SkewedTable(entries.where(is_revisit).drop(*payload_cols), ["response"])
    resolved = revisits.join(
        valid_responses.agg(F.min("page_id").alias("refers_to")), "left"
    )
    resolved = resolved.withColumn(
        "problem",
        F.coalesce("problem", F.when(F.isnull(payload_cols[0]), "missing_response")),
    )
    combined = entries.where(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )
    return combined.select(
        "page_id",
        *payload_cols,
        "record_type",
        "refers_to",
        "url",
        "path",
        "offset",
        "problem",
    )


def _with_original_ids(pages: DataFrame) -> DataFrame:
    """Return each page with its `payload`, the payload `digest`, and `original`, the lowest id among its duplicates."""
    payload = whole_text("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        whole_text("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    by_digest = hashed_pages.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    return join_lookup(
        hashed_pages,
        materialize(duplicates.drop("copies"), "repeated-payloads"),
        ["digest"],
        "left",
    )


def _encode_page(page: dict, date: str, compression_level: int) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = page["original"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": escape_uri(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["WARC-Page-ID"] = str(page["page_id"])
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["original"]),
        }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    return encode_record(
        headers,
        http_header if is_revisit else http_header + page["payload"],
        compression_level,
    )


def _write_warc_file(path: str, members: Iterator[bytes], file_bytes: int) -> dict:
    """Write gzip members to a new file until it reaches `file_bytes` or the iterator is exhausted."""
    filesystem, fs_path = get_file_system(path)
    record_count = size = 0
    with filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=1 << 20
    ) as archive:
        while size < file_bytes and (member := next(members, None)):
            record_count, size = record_count + 1, size + archive.write(member)
    return {"path": path, "records": record_count, "bytes": size}
