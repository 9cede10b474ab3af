"""Tests that a delivery task's memory stays bounded however many bodies it posts. The oversized hits are synthetic."""

import datetime
import tracemalloc
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hitmill.delivery.ledger import DeliveryLedger
from hitmill.delivery.transport import Sender
from hitmill.rules import RuleSet
from hitmill.settings import ImportSettings
from hitmill.sources.log_files import TableLogs
from hitmill.sources.tables import SCHEMAS
from hitmill.streaming.imports import FileImportJob
from hitmill.streaming.replay import TableReplay, backfill
from tests.fake_tracker import TRACKER, FakeTracker, noted_chunks
from tests.support import lines, make_log_line, spark_settings

MB = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SINGLE_CONNECTION_TRACKER = replace(TRACKER, connections=1)


@pytest.fixture(autouse=True)
def default_batch_bytes(spark):
    """Unset the Arrow batch size limit for each test, since other jobs may have left one in the session."""
    original_limit = spark.conf.get(BATCH_BYTES_SETTING, None)
    spark.conf.unset(BATCH_BYTES_SETTING)
    yield
    if original_limit is not None:
        spark.conf.set(BATCH_BYTES_SETTING, original_limit)


def test_stopped_and_resumed_runs_limit_arrow_batch_size(spark, tmp_path):
    body = F.concat(
        F.lit('{"requests":[{"url":"'), F.repeat(F.lit("x"), MB // 2), F.lit('"}]}')
    )
    metadata_columns = dict.fromkeys(
        ("file_id", "n_hits", "first_line", "last_line", "submitted_so_far"),
        F.lit(1).cast("long"),
    )
    batches_df = (
        spark.range(24).toDF("batch_no").withColumns(metadata_columns | {"body": body})
    )
    tracker = FakeTracker(tmp_path / "posts")
    ledger = DeliveryLedger(spark, str(tmp_path / "ledger"))
    with noted_chunks(tmp_path / "chunks") as chunk_sizes:
        ledger.deliver(
            batches_df, SINGLE_CONNECTION_TRACKER, tracker, run="first", stop_after=1
        )
        ledger.deliver(batches_df, SINGLE_CONNECTION_TRACKER, tracker, run="first")
    assert len(tracker.posts()) == ledger.acknowledged().count() == 24
    assert max(chunk_sizes) < 4 * MB
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_task_decodes_one_body_at_a_time(tmp_path):
    body = '{"requests":[{"url":"\U0001f600' + "x" * (MB // 8) + '"}]}'
    record_batch = pa.RecordBatch.from_pylist(
        [{"file_id": 1, "batch_no": n, "attempt": 1, "body": body} for n in range(100)]
    )
    sender = Sender(
        TRACKER, FakeTracker(tmp_path / "posts"), str(tmp_path / "journal"), "run"
    )
    tracemalloc.start()
    try:
        (receipts,) = sender([record_batch])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert receipts["batch_no"].to_pylist() == [*range(100)]
    assert set(receipts["http_status"].to_pylist()) == {200}
    assert peak_bytes < record_batch.nbytes / 2


def test_stream_limits_arrow_batch_size(spark, tmp_path):
    arrived_at = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
    files_df = spark.createDataFrame(
        [(1, "1.log", 1, arrived_at, True)], SCHEMAS["log_files"]
    )
    archive = TableLogs(
        files_df, lines(spark, *[make_log_line(http_referer="x" * (MB // 8))] * 80)
    )
    settings = ImportSettings(
        RuleSet.from_lists(paths=["/admin"]),
        tracker=SINGLE_CONNECTION_TRACKER,
        batch_size=4,
    )
    job = FileImportJob(
        spark,
        str(tmp_path / "job"),
        archive.only,
        settings,
        FakeTracker(tmp_path / "posts"),
    )
    with noted_chunks(tmp_path / "chunks") as chunk_sizes:
        backfill(job, TableReplay(files_df, "arrived_at"))
    assert job.totals.read().first().hits_delivered == 80
    assert max(chunk_sizes) < 4 * MB


@pytest.mark.parametrize(("chosen", "most"), [("64MB", 4 * MB), ("256k", MB)])
def test_session_config_can_lower_but_not_raise_stream_batch_limit(
    spark, tmp_path, chosen, most
):
    arrived_at = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
    files_df = spark.createDataFrame(
        [(1, "1.log", 1, arrived_at, True)], SCHEMAS["log_files"]
    )
    archive = TableLogs(
        files_df, lines(spark, *[make_log_line(http_referer="x" * (MB // 8))] * 80)
    )
    settings = ImportSettings(
        RuleSet.from_lists(paths=["/admin"]),
        tracker=SINGLE_CONNECTION_TRACKER,
        batch_size=4,
    )
    job = FileImportJob(
        spark,
        str(tmp_path / "job"),
        archive.only,
        settings,
        FakeTracker(tmp_path / "posts"),
    )
    with spark_settings(spark, {BATCH_BYTES_SETTING: chosen}), noted_chunks(
        tmp_path / "chunks"
    ) as chunk_sizes:
        backfill(job, TableReplay(files_df, "arrived_at"))
        assert spark.conf.get(BATCH_BYTES_SETTING) == chosen
    assert job.totals.read().first().hits_delivered == 80
    assert max(chunk_sizes) < most
