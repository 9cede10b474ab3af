"""Round-trip tests for writing and reading WARC archives. The corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from hitmill.llm import queries
from hitmill.llm.tables import SCHEMAS
from hitmill.llm.warc import build_page_index, read_warc, write_warc
from hitmill.llm.warc_format import encode_record, read_records
from tests.llm.support import make_documents, with_conflicting_columns
from tests.support import LARGE_SCALE_PLAN_SETTINGS, spark_settings

COPIED, SMALL = "é" * 50, "x" * 99
PAGES = [
    *(
        (n, f"http://example.org/{n}", COPIED)
        for n in (7, 5, 5, None, *range(100, 140))
    ),
    (8, "http://example.org/a b\r\nWARC-Type: revisit", SMALL),
    (9, None, SMALL),
    (10, "", None),
    (11, "u", ""),
    (12, "u", "\r\n\r\nWARC/1.1\r\n\r\n\x00🦊"),
    (13, "u", random.Random(0).randbytes(2_000_000).hex()),
]


def make_gzip_member(block, *headers):
    return gzip.compress(b"\r\n".join([b"WARC/1.0", *headers, b"", block, b"", b""]))


def read(content):
    return [*read_records(io.BytesIO(content), part_bytes=1 << 24)]


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_PLAN_SETTINGS])
def test_round_trips_edge_case_pages_and_deduplicates_payloads(
    spark, tmp_path, settings
):
    with spark_settings(spark, settings):
        pages_df = with_conflicting_columns(
            make_documents(spark, PAGES, SCHEMAS["pages"])
        )
        archives_df = write_warc(pages_df, f"{tmp_path}/a %20b", file_bytes=2000)
        records = read_warc(archives_df).collect()
        index_rows = build_page_index(read_warc(archives_df)).collect()
    assert (
        sum(row.records for row in archives_df.collect()) == len(PAGES)
        and archives_df.count() > 5
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.glob("*/*.gz")
    )

    expected_index = Counter()
    expected_payloads = Counter()
    for page_id, _, page in PAGES:
        payload = (page or "").encode()
        is_revisit = page == COPIED and page_id != 5
        type_and_reference = ("revisit", 5) if is_revisit else ("response", None)
        expected_index[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
            None,
        ] += 1
        expected_payloads[b"" if is_revisit else payload] += 1
    assert Counter((*row[:5], row.problem) for row in index_rows) == expected_index
    assert Counter(bytes(row.payload) for row in records) == expected_payloads
    assert {row.url for row in index_rows if row.page_id in (8, 9)} == {
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20revisit",
    }


def test_reads_third_party_records_with_correct_offsets():
    digest_header = b"WARC-Block-Digest: sha1:" + base64.b32encode(
        hashlib.sha1(b"a: b").digest()
    )
    members = [
        make_gzip_member(
            b"a: b",
            b"warc-type: warcinfo",
            b"X-Note: one",
            b"\ttwo",
            digest_header,
            b"Content-Length: 4",
        )
    ]
    members += [encode_record({}, bytes(size), 6) for size in (0, 1 << 20, 5_000_000)]
    content = b"".join(members)
    records = read(content)
    assert [
        content[record.offset : record.offset + record.length] for record in records
    ] == members
    assert [(len(record.payload), record.problem) for record in records] == [
        (n, None) for n in (4, 0, 1 << 20, 5_000_000)
    ]
    assert records[0].headers["x-note"] == "one two"


HIGH_ENTROPY_RECORD = encode_record(
    {}, random.Random(1).randbytes(9000).hex().encode(), 6
)


@pytest.mark.parametrize(
    ("problem", "damaged"),
    [
        (
            "corrupt_member",
            HIGH_ENTROPY_RECORD[:500] + bytes(20) + HIGH_ENTROPY_RECORD[520:],
        ),
        ("corrupt_member", b"no gzip at all" * 9000),
        ("bad_header", gzip.compress(bytes(3_000_000))),
        ("bad_header", gzip.compress(b"something else")),
        ("bad_header", make_gzip_member(b"abc", b"Content-Length: -3")),
        ("bad_length", make_gzip_member(b"abc", b"Content-Length: 2")),
        ("bad_length", make_gzip_member(b"abc", b"Content-Length: 9")),
        (
            "block_digest",
            make_gzip_member(
                b"abc", b"Content-Length: 3", b"WARC-Block-Digest: sha1:00"
            ),
        ),
        (
            "payload_digest",
            encode_record({"WARC-Payload-Digest": "unknown:00"}, b"abc", 6),
        ),
    ],
    ids=range(9),
)
def test_reports_corruption_and_resumes_at_next_record(problem, damaged):
    assert [
        record.problem
        for record in read(HIGH_ENTROPY_RECORD + damaged + HIGH_ENTROPY_RECORD)
    ] == [None, problem, None]


def test_verifies_large_record_size_and_digest_in_bounded_memory():
    chunk = bytes(range(256)) * 4096
    size = 300 << 20
    digest = hashlib.sha256()
    for _ in range(300):
        digest.update(chunk)
    header = f"WARC/1.1\r\nWARC-Block-Digest: sha256:{digest.hexdigest()}\r\nContent-Length: {size}\r\n\r\n"
    compressor = zlib.compressobj(1, wbits=16 + zlib.MAX_WBITS)
    content = b"".join(
        [
            *map(compressor.compress, [header.encode(), *[chunk] * 300, b"\r\n\r\n"]),
            compressor.flush(),
        ]
    )
    tracemalloc.start()
    (record,) = (
        part
        for part in read_records(io.BytesIO(content), part_bytes=1 << 20)
        if part.is_last
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (record.payload_bytes, record.payload_sha256, record.problem) == (
        size,
        digest.hexdigest(),
        None,
    )
    assert peak_memory < 20 << 20


def test_reads_large_page_in_parts_and_indexes_full_payload_with_revisits(
    spark, tmp_path
):
    payload = PAGES[-1][2].encode()
    pages_df = make_documents(
        spark, [(n, "u", payload.decode()) for n in (1, 2)], SCHEMAS["pages"]
    )
    archives_df = write_warc(pages_df, str(tmp_path))
    parts = (
        read_warc(archives_df, part_bytes=100_000).orderBy("payload_start").collect()
    )
    assert len(parts) > 20 and b"".join(part.payload for part in parts) == payload
    size_and_digest = len(payload), hashlib.sha256(payload).hexdigest()
    for with_payloads in (True, False):
        index_rows = build_page_index(
            read_warc(archives_df, with_payloads, part_bytes=100_000)
        ).collect()
        assert sorted(row[:5] for row in index_rows) == [
            (1, *size_and_digest, "response", None),
            (2, *size_and_digest, "revisit", 1),
        ]


def test_reports_truncated_member_at_end_of_file_and_before_other_records():
    assert [
        record.problem
        for record in read(HIGH_ENTROPY_RECORD + HIGH_ENTROPY_RECORD[:-3])
    ] == [None, "truncated"]
    assert [
        record.problem is None
        for record in read(
            HIGH_ENTROPY_RECORD[:4000] + HIGH_ENTROPY_RECORD + HIGH_ENTROPY_RECORD
        )
    ] == [False, True, True]
    assert read(b"") == []


def test_reports_missing_files_and_responses_and_handles_empty_input(spark, tmp_path):
    pages_df = make_documents(spark, PAGES[:2], SCHEMAS["pages"])
    index_df = build_page_index(
        read_warc(write_warc(pages_df, f"{tmp_path}/some", file_bytes=1))
    )
    revisit_path = index_df.filter("record_type = 'revisit'").first().path
    paths_df = make_documents(
        spark,
        [(revisit_path,), (revisit_path,), (None,), (f"{tmp_path}/missing.gz",)],
        "path string",
    )
    assert sorted(
        row.problem for row in build_page_index(read_warc(paths_df)).collect()
    ) == ["missing_response", "unreadable"]
    assert (
        build_page_index(
            read_warc(write_warc(pages_df.limit(0), f"{tmp_path}/none"))
        ).collect()
        == []
    )


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{Path(sample_dir(0.01), 'pages.parquet')}'"
        )
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert sorted(queries.archived_pages(spark, sample_dir(0.01)).collect()) == sorted(
        expected
    )
