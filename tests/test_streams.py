"""Test that streaming results do not depend on micro-batch boundaries, input order or crashes."""

import json
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hitmill.queries.imports import load_import_settings
from hitmill.queries.sql import load_statement
from hitmill.sources.log_files import open_arrivals, watch_folder
from hitmill.sources.tables import (
    read_archive,
    read_hits,
    read_lines,
    read_requests,
    read_rules,
    read_table,
)
from hitmill.streaming.dedupe import RequestDeduplicator
from hitmill.streaming.imports import HitBatcher, FileImportJob, LineImportJob
from hitmill.streaming.live_rules import LiveFilter
from hitmill.streaming.monitors import ErrorAlerts, VerdictMonitor
from hitmill.streaming.receipts import ReceiptMatcher
from hitmill.streaming.replay import TableReplay, backfill
from hitmill.streaming.visits import VisitSessionizer
from tests.fake_tracker import FakeTracker
from tests.support import assert_matches_sql, make_log_line, run_sql, stopped_at_commit


def make_shuffled_replay(df):
    """Return a replay of two micro-batches split by row hash, independent of time and line order."""
    replay = TableReplay(df.withColumn("lot", F.hash(*df.columns)), "lot", increments=2)
    replay.stream = replay.stream.drop("lot")
    return replay


def crash_and_restart(job, *replays, at_commit):
    """Crash the job at the given commit, then restart it and run it to completion."""
    with stopped_at_commit(at_commit, raised=StreamingQueryException):
        backfill(job, *replays)
    job.start(*(replay.stream for replay in replays)).awaitTermination()
    backfill(job, *replays)


def test_line_import(spark, odd_dir, tmp_path):
    job = LineImportJob(spark, str(tmp_path), load_import_settings(spark, odd_dir))
    crash_and_restart(
        job, make_shuffled_replay(read_lines(spark, odd_dir)), at_commit=2
    )
    assert_matches_sql(job.hits.read().drop("day"), odd_dir, "stream_import_hits")
    invalid_rows = run_sql(
        odd_dir,
        f"FROM ({load_statement('shared/judged_lines')}) WHERE verdict IN ('malformed', 'error')",
    )
    assert sorted(row.line for row in job.quarantine.read().collect()) == sorted(
        row["line"] for row in invalid_rows
    )


def test_hit_batcher(spark, odd_dir, tmp_path):
    job = HitBatcher(
        spark,
        str(tmp_path),
        replace(load_import_settings(spark, odd_dir), batch_size=7),
    )
    replay = make_shuffled_replay(read_lines(spark, odd_dir))
    crash_and_restart(job, replay, at_commit=4)
    assert {row.n_hits for row in job.batches.read().collect()} == {7}
    job.finish()

    hits = job.hits.read().orderBy("file_id", "batch_no", "batch_pos").collect()
    expected_keys = [
        (row["file_id"], row["line_no"])
        for row in run_sql(odd_dir, load_statement("stream_import_hits"))
    ]
    hits_per_file = sorted(Counter(file_id for file_id, _ in expected_keys).items())
    assert sorted((hit.file_id, hit.line_no) for hit in hits) == sorted(expected_keys)
    assert [(hit.file_id, hit.batch_no, hit.batch_pos) for hit in hits] == [
        (file_id, n // 7, n % 7 + 1)
        for file_id, hit_count in hits_per_file
        for n in range(hit_count)
    ]
    bodies = [
        json.loads(row.body)
        for row in job.batches.read().orderBy("file_id", "batch_no").collect()
    ]
    assert [hit["url"] for body in bodies for hit in body["requests"]] == [
        hit.url for hit in hits
    ]
    with pytest.raises(RuntimeError, match="has ended"):
        job.start(replay.stream)


def test_file_import_does_not_post_duplicates(spark, odd_dir, tmp_path):
    archive = read_archive(spark, odd_dir)
    tracker = FakeTracker(tmp_path / "posts", {(1, 1): 500})
    job = FileImportJob(
        spark,
        str(tmp_path / "job"),
        archive.only,
        load_import_settings(spark, odd_dir),
        tracker,
    )
    crash_and_restart(job, make_shuffled_replay(archive.files), at_commit=3)
    batch_sizes = [
        batch["n_hits"] for batch in run_sql(odd_dir, load_statement("deliver_batches"))
    ]
    assert sorted(len(post["requests"]) for post in tracker.posts()) == sorted(
        batch_sizes
    )
    totals = (
        job.totals.read()
        .agg(F.sum("files"), F.sum("hits_submitted"), F.sum("hits_delivered"))
        .first()
    )
    assert totals == (archive.files.count(), sum(batch_sizes), sum(batch_sizes) - 600)
    assert job.status.read().count() == archive.files.count()


def test_file_import_from_watched_folder(spark, odd_dir, tmp_path):
    tracker = FakeTracker(tmp_path / "posts")
    input_dir = tmp_path / "inbox"
    job = FileImportJob(
        spark,
        str(tmp_path / "job"),
        open_arrivals,
        load_import_settings(spark, odd_dir),
        tracker,
    )
    input_dir.mkdir()
    for new_files in (
        {"a 1.log": make_log_line(request_uri="/a"), "bad.log": "{"},
        {"b.log": make_log_line(request_uri="/b")},
    ):
        for name, text in new_files.items():
            (input_dir / name).write_text(text)
        job.start(watch_folder(spark, str(input_dir))).awaitTermination()
    assert tracker.urls() == ["https://www.example.org/a", "https://www.example.org/b"]
    assert sorted(row.state for row in job.status.read().collect()) == [
        "accepted",
        "accepted",
        "rejected",
    ]


def test_verdict_monitor_with_all_requests_within_watermark(spark, odd_dir, tmp_path):
    job = VerdictMonitor(
        spark, str(tmp_path), read_rules(spark, odd_dir), horizon="30 days"
    )
    crash_and_restart(
        job, make_shuffled_replay(read_requests(spark, odd_dir)), at_commit=1
    )
    assert_matches_sql(job.hours.read().drop("week"), odd_dir, "stream_verdict_windows")


def test_error_alerts(spark, odd_dir, tmp_path):
    job = ErrorAlerts(spark, str(tmp_path))
    crash_and_restart(
        job, make_shuffled_replay(read_requests(spark, odd_dir)), at_commit=2
    )
    assert_matches_sql(job.alerts.read().drop("week"), odd_dir, "stream_error_alerts")


@pytest.mark.parametrize("horizon", [None, "30 days"])
def test_deduplicator(spark, odd_dir, tmp_path, horizon):
    job = RequestDeduplicator(spark, str(tmp_path), horizon)
    crash_and_restart(
        job, make_shuffled_replay(read_requests(spark, odd_dir)), at_commit=1
    )
    assert_matches_sql(job.requests.read(), odd_dir, "stream_dedupe_requests")


def test_micro_batch_written_but_not_checkpointed_is_not_written_again(
    spark, odd_dir, tmp_path
):
    class CrashAfterWriteDeduplicator(RequestDeduplicator):
        def store(self, batch_df, load):
            super().store(batch_df, load)
            raise InterruptedError

    replay = make_shuffled_replay(read_requests(spark, odd_dir))
    with pytest.raises(StreamingQueryException):
        backfill(CrashAfterWriteDeduplicator(spark, str(tmp_path)), replay)
    job = RequestDeduplicator(spark, str(tmp_path))
    backfill(job, replay)
    assert_matches_sql(job.requests.read(), odd_dir, "stream_dedupe_requests")


def test_visit_sessionizer(spark, odd_dir, tmp_path):
    job = VisitSessionizer(spark, str(tmp_path), read_rules(spark, odd_dir))
    crash_and_restart(
        job, make_shuffled_replay(read_requests(spark, odd_dir)), at_commit=2
    )
    assert_matches_sql(job.visits(), odd_dir, "stream_visits")


def test_receipt_matcher_with_receipts_arriving_before_hits(spark, odd_dir, tmp_path):
    job = ReceiptMatcher(spark, str(tmp_path))
    receipt_replay = TableReplay(
        read_table(spark, odd_dir, "delivery_receipts"), "sent_at", increments=1
    )
    crash_and_restart(
        job,
        receipt_replay,
        make_shuffled_replay(read_hits(spark, odd_dir)),
        at_commit=3,
    )
    assert_matches_sql(
        job.outcomes().drop("sent_at", "day"), odd_dir, "stream_receipt_match"
    )


def test_live_filter_with_late_and_out_of_order_rule_changes(
    spark, sample_dir, tmp_path
):
    data_dir = sample_dir(0.001)
    job = LiveFilter(
        spark, str(tmp_path), read_table(spark, data_dir, "exclusion_rules")
    )
    request_replay = TableReplay(
        read_requests(spark, data_dir), "received_at", increments=1
    )
    crash_and_restart(
        job,
        request_replay,
        make_shuffled_replay(read_table(spark, data_dir, "rule_changes")),
        at_commit=4,
    )
    verdicts_df = job.verdicts.read().select(
        "record_id", "verdict", "rule_id", "rules_as_of"
    )
    assert_matches_sql(verdicts_df, data_dir, "stream_rule_updates")
