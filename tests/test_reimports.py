"""Tests for re-imported, overlapping and corrupt logs. All logs are synthetic."""

import datetime
import re
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hitmill.limits import BROADCAST_ROWS, HOT_GROUP_ROWS
from hitmill.operators import line_keys
from hitmill.plans.hit_store import ClassifiedLineTables
from hitmill.plans.reimports import LineLedger, OverlappingLogImporter
from hitmill.plans.salvage import mended_records, recover_quarantined_lines
from hitmill.rules import RuleSet
from hitmill.settings import ImportSettings
from hitmill.sources.log_files import TableLogs
from hitmill.sources.tables import SCHEMAS
from hitmill.storage import scratch
from tests.fake_tracker import TRACKER, FakeTracker
from tests.support import (
    LARGE_SCALE_PLAN_SETTINGS,
    evaluate,
    lines,
    make_log_line,
    get_explain_output,
    scratch_scans,
    spark_settings,
    stopped_at_commit,
)


@pytest.fixture
def settings(spark):
    return ImportSettings(
        RuleSet.from_lists(paths=["/[ab]"]), tracker=TRACKER, batch_size=2
    )


def logs(spark, pages_by_file):
    """Build one log file per ID, arriving in ID order, with one request per letter; `!` produces a malformed line."""
    arrival_time = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
    files = [
        (file_id, f"{file_id}.log", 1, arrival_time, True) for file_id in pages_by_file
    ]
    rows = [
        (
            file_id,
            line_no,
            page if page == "!" else make_log_line(request_uri=f"/{page}"),
        )
        for file_id, pages in pages_by_file.items()
        for line_no, page in enumerate(pages, 1)
    ]
    return TableLogs(
        spark.createDataFrame(files, SCHEMAS["log_files"]),
        spark.createDataFrame(rows, SCHEMAS["log_lines"]),
    )


def get_sent_pages(tracker):
    return "".join(url[-1] for url in tracker.urls())


def test_backfill_sends_missing_hits_once_after_crash_and_batch_size_change(
    spark, settings, tmp_path
):
    source = logs(spark, {1: "abcdefgg"})
    ledger_dir = str(tmp_path / "ledger")
    with stopped_at_commit(2):
        LineLedger(spark, ledger_dir).backfill(
            source, settings, FakeTracker(tmp_path / "first", {(1, 1): 500})
        )
    new_settings = replace(
        settings, rules=RuleSet.from_lists(paths=["/[bce]"]), batch_size=1
    )
    tracker = FakeTracker(tmp_path / "second")
    second_run = LineLedger(spark, ledger_dir).backfill(source, new_settings, tracker)
    assert sorted(
        second_run.actions.select("line_no", "action", "batch_no").collect()
    ) == [
        (1, "send", 0),
        (3, "retract", None),
        (6, "send", 1),
    ]
    ledger = LineLedger(spark, ledger_dir)
    assert ledger.backfill(source, new_settings, tracker).files.first().ok
    assert (
        get_sent_pages(tracker),
        [hit.url[-1] for hit in ledger.retracted.read().collect()],
    ) == ("af", ["c"])


def test_backfill_selects_pending_hits_once_with_duplicate_and_null_line_numbers(
    spark, settings, tmp_path
):
    base_logs = logs(spark, {1: "acd", 2: ""})
    ledger = LineLedger(spark, str(tmp_path / "ledger"))
    edge_cases = [
        (1, 1, make_log_line(request_uri="/a")),
        (1, None, make_log_line(request_uri="/e")),
        (None, 1, None),
    ]
    source = replace(
        base_logs,
        lines=base_logs.lines.union(
            spark.createDataFrame(edge_cases, SCHEMAS["log_lines"])
        ),
    )
    new_settings = replace(settings, rules=RuleSet.from_lists(paths=["/c"]))
    tracker = FakeTracker(tmp_path / "posts")
    with scratch_scans() as first_scans:
        ledger.backfill(source, settings, tracker)
    with scratch_scans() as second_scans:
        actions = ledger.backfill(source, new_settings, tracker).actions
    assert sorted(actions.select("line_no", "action").collect()) == [
        (1, "send"),
        (1, "send"),
        (2, "retract"),
    ]
    assert "".join(sorted(get_sent_pages(tracker))) == "aacd"
    # Classified lines are scanned for file states, keys and pending hits; keys for buckets and pending lines.
    assert (
        first_scans["line-keys"],
        second_scans["scanned"],
        second_scans["line-keys"],
    ) == (0, 3, 2)


def test_overlapping_import_skips_hits_from_previously_accepted_files(
    spark, settings, tmp_path
):
    tracker = FakeTracker(tmp_path / "posts")

    def import_logs(pages_by_file):
        status = OverlappingLogImporter(spark, str(tmp_path / "state")).add(
            logs(spark, pages_by_file), settings, tracker
        )
        return sorted(
            status.select(
                "file_id", "known_hits", "new_hits", "first_new_line"
            ).collect()
        )

    assert import_logs({1: "acc", 2: "de!", 3: "cccd"}) == [
        (1, 0, 2, 2),
        (2, None, None, None),
        (3, 2, 2, 3),
    ]
    for _ in range(2):
        assert import_logs({4: "cccd", 5: "dde"}) == [(4, 4, 0, None), (5, 1, 2, 2)]
    assert "".join(sorted(get_sent_pages(tracker))) == "cccdde"


@pytest.mark.parametrize("hot_group_rows", ["10000", "3"])
def test_occurrence_keys_number_duplicates_in_one_scan_unless_skewed(
    spark, hot_group_rows
):
    duplicates = [
        (1, line_no, "a") for line_no in (-5, 1, 2, 2, *range(100, 90_000, 1000))
    ]
    edge_cases = [
        (1, 3, "b"),
        (2, 1, "a"),
        (1, None, "a"),
        (None, 1, "a"),
        (1, 4, None),
    ]
    df = spark.createDataFrame(
        duplicates + edge_cases, "file_id bigint, line_no bigint, digest string"
    )
    df = scratch.materialize(df.withColumn("cdt", F.lit(None).cast("string")), "texts")
    occurrence = (
        F.row_number()
        .over(Window.partitionBy("file_id", "digest").orderBy("line_no"))
        .cast("bigint")
    )
    key = F.format_string(
        "%016X%016X", F.xxhash64(occurrence, "digest"), F.xxhash64("digest", occurrence)
    )
    expected = df.dropna(subset=["file_id", "line_no", "digest"]).select(
        "file_id", "line_no", key
    )
    with spark_settings(spark, {HOT_GROUP_ROWS.setting: hot_group_rows}):
        keyed = line_keys.key_by_text_occurrence(df)
    assert sorted(keyed.select("file_id", "line_no", F.hex("key")).collect()) == sorted(
        expected.collect()
    )
    assert (get_explain_output(keyed).count("FileScan") == 1) == (
        hot_group_rows == "10000"
    )


def test_quarantine_recovery_extracts_complete_objects_and_is_idempotent(
    spark, settings, tmp_path
):
    valid = make_log_line(request_uri="/x")
    excluded = make_log_line(request_uri="/a")
    expected_by_line = {
        valid + valid: [(1, "kept"), (2, "kept")],
        f'Jan 1 web: {{"level": 1, {excluded} \\x41': [(1, "path")],
        valid[:40] + valid: [(1, "kept")],
        make_log_line("geoip_country_code", http_accept=None).replace(
            '"0.120"', "0.120"
        ): [(1, "kept")],
        f"[{valid}, {make_log_line(request_uri='http://[')}]": [
            (1, "kept"),
            (2, "error"),
        ],
        f'{{"inner": {valid}}}': [(0, "lost")],
        valid[:-1]: [(0, "lost")],
        valid.replace('"200"', "NaN"): [(0, "lost")],
        "": [(0, "lost")],
    }
    tables = ClassifiedLineTables(spark, str(tmp_path))
    tables.add(lines(spark, *expected_by_line, valid), settings, "only")
    actual = (
        recover_quarantined_lines(tables, settings)
        .select("line_no", "record_no", "verdict")
        .collect()
    )
    assert sorted(actual) == [
        (line_no, *record)
        for line_no, records in enumerate(expected_by_line.values(), 1)
        for record in records
    ]
    recover_quarantined_lines(tables, settings)
    assert sorted(hit.line_no for hit in tables.recovered.read().collect()) == [
        1,
        1,
        3,
        4,
        5,
    ]
    assert [
        row.line for row in tables.quarantine.read().orderBy("line_no").collect()
    ] == [*expected_by_line][4:]


def test_recovers_long_objects_after_a_megabyte_of_malformed_json(spark):
    records = [
        make_log_line(http_referer="ü" * length) for length in (*range(60, 110), 5000)
    ]
    assert evaluate(spark, mended_records, ['{"a" ' * 200_000 + "".join(records)]) == [
        records
    ]


def test_backfill_above_broadcast_threshold_shuffles_only_pending_hits(
    spark, settings, tmp_path
):
    tracker = FakeTracker(tmp_path / "posts")
    ledger = LineLedger(spark, str(tmp_path / "ledger"))
    with (
        spark_settings(
            spark, LARGE_SCALE_PLAN_SETTINGS | {BROADCAST_ROWS.setting: "3"}
        ),
        mock.patch.object(
            scratch, "write_parquet", wraps=scratch.write_parquet
        ) as write_spy,
    ):
        ledger.backfill(logs(spark, {1: "acdbefg"}), settings, tracker)
        plans = "".join(
            get_explain_output(call.args[0], "formatted")
            for call in write_spy.call_args_list
        )
    assert [url[-1] for url in tracker.urls()] == [*"cdefg"]
    assert sorted(row.line_no for row in ledger.delivered().collect()) == [
        2,
        3,
        5,
        6,
        7,
    ]
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plans)
    assert shuffle_inputs and not any(
        re.search(r"\bhit#", columns) for columns in shuffle_inputs
    )


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_bitmap_semi_join_returns_exactly_the_selected_lines(spark, broadcast_rows):
    line_numbers = [-(2**63), *range(-300, 600), 2**40, 2**63 - 1]
    rows = [(file_id, line_no) for file_id in (1, 2) for line_no in line_numbers]
    schema = "file_id bigint, line_no bigint"
    selected = [
        row for row in rows if row[0] == 1 and row[1] % 3 and not 64 <= row[1] < 128
    ] + [(2, 63)]
    with spark_settings(spark, {BROADCAST_ROWS.setting: broadcast_rows}):
        actual = line_keys.semi_join_lines(
            *(spark.createDataFrame(data * 2, schema) for data in (rows, selected))
        )
        assert sorted(map(tuple, actual.collect())) == sorted(selected * 2)
