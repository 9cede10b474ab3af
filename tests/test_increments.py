"""Test that the cost of an incremental load scales with the new data, not with the number of earlier loads."""

import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from hitmill.limits import COMMITS_PER_MERGE
from hitmill.plans.hit_store import HitStore
from hitmill.rules import RuleSet
from hitmill.settings import ImportSettings
from hitmill.sources.log_files import TableLogs
from hitmill.sources.tables import SCHEMAS
from hitmill.storage.buckets import BucketedTable
from hitmill.storage.table import StoredTable
from hitmill.streaming.imports import HitBatcher
from hitmill.streaming.receipts import ReceiptMatcher
from hitmill.streaming.visits import VisitSessionizer
from tests.support import lines, make_log_line, records, spark_settings

NOON = datetime.datetime(2024, 3, 1, 12, tzinfo=datetime.UTC)


@pytest.fixture
def rows_written(spark, tmp_path):
    """Return a function that counts the rows across all of a table's commits, including superseded ones."""
    return lambda table: spark.read.parquet(
        f"{tmp_path}/{table}", recursiveFileLookup=True
    ).count()


def test_compaction_bounds_file_count_and_manifest_size(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint, day date", partition_by="day")
    with spark_settings(spark, {COMMITS_PER_MERGE.setting: "3"}):
        for load_id in [*range(11), 0, 10]:
            table.append(
                spark.range(load_id, load_id + 1).withColumn("day", F.lit(NOON.date())),
                f"load/{load_id}",
            )
    assert sorted(row.id for row in table.read().collect()) == [*range(11)]
    assert len(table.read().inputFiles()) == 3
    assert (
        max(manifest.stat().st_size for manifest in tmp_path.glob("_manifests/*.json"))
        < 300
    )


def count_scanned_rows(df):
    """Execute the DataFrame and return the `numOutputRows` metric of its first Parquet scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_rows_scanned_by_lookup_do_not_grow_with_table_size(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path), "id bigint, shelf bigint", bucket_by="shelf"
    )
    counts_by_run = {}
    for run in range(1, 31):
        table.append(
            spark.range(run * 1000, run * 1000 + 1000, 1, 1).withColumn(
                "shelf", F.lit(run)
            ),
            str(run),
        )
        if run in (3, 30):
            with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
                matched_df = table.matching(
                    spark.range(run * 1000 + 990, 10**5).withColumn(
                        "shelf", F.lit(run)
                    ),
                    ["id"],
                )
                counts_by_run[run] = count_scanned_rows(matched_df), matched_df.count()
    assert counts_by_run == {3: (1000, 10), 30: (1000, 10)}


def test_lookup_prunes_unrelated_day_partitions(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path), "id bigint, day date", bucket_by="id", partition_by="day"
    )
    df = spark.range(20).withColumn(
        "day", F.when(F.col("id") > 0, F.date_from_unix_date(F.col("id").cast("int")))
    )
    table.append(df, "all")
    matched_df = table.matching(df.filter("id IN (0, 7)"), ["id"])
    assert (
        sorted(row.id for row in matched_df.collect()),
        len(matched_df.inputFiles()),
    ) == ([0, 7], 2)


def test_hit_store_reads_only_partitions_with_deleted_hits(spark, tmp_path):
    store = HitStore(spark, str(tmp_path))
    settings = ImportSettings(RuleSet())

    def add_file_and_capture_reads(file_id, path, *timestamps):
        files_df = spark.createDataFrame(
            [(file_id, path, 1, NOON, True)], SCHEMAS["log_files"]
        )
        lines_df = lines(
            spark, *(make_log_line(time_iso8601=ts) for ts in timestamps)
        ).withColumn("file_id", F.lit(file_id))
        with mock.patch.object(store.hits, "read", wraps=store.hits.read) as read_spy:
            store.add(TableLogs(files_df, lines_df), settings, replace_paths=True)
        return [call.args for call in read_spy.call_args_list]

    assert add_file_and_capture_reads(1, "a", "2024-03-01T00:00:00Z", "no time") == []
    assert (
        add_file_and_capture_reads(
            2, "b", "2024-03-01T00:00:00Z", "2024-03-02T00:00:00Z"
        )
        == []
    )
    assert add_file_and_capture_reads(3, "a", "2024-03-03T00:00:00Z") == [
        ({"2024-03-01", None},)
    ]
    assert sorted(hit.file_id for hit in store.hits.read().collect()) == [2, 2, 3]


def test_hit_batcher_state_holds_only_open_batches_and_a_counter(
    spark, tmp_path, rows_written
):
    job = HitBatcher(spark, str(tmp_path), ImportSettings(RuleSet(), batch_size=10))
    with mock.patch.object(job.hits, "read", side_effect=AssertionError):
        for micro_batch_id, line_count in enumerate([40, 33]):
            job.store(
                job.transform(lines(spark, *[make_log_line()] * line_count)),
                str(micro_batch_id),
            )
        job.finish()
    assert rows_written("tails") == 1 + 3
    assert [
        batch.n_hits for batch in job.batches.read().orderBy("batch_no").collect()
    ] == [10] * 7 + [3]


def test_visit_sessionizer_writes_only_changed_visits(spark, tmp_path, rows_written):
    job = VisitSessionizer(spark, str(tmp_path), RuleSet())
    for micro_batch_id, visitor_count in enumerate([50, 1]):
        job.store(
            job.transform(
                records(
                    spark, *({"http_user_agent": str(n)} for n in range(visitor_count))
                )
            ),
            str(micro_batch_id),
        )
    assert rows_written("visits") == 50 + 2
    with spark_settings(spark, {COMMITS_PER_MERGE.setting: "3"}):
        job.store(job.transform(records(spark, {"http_user_agent": "0"})), "merging")
    assert sorted(visit.hits for visit in job.visits().collect()) == [1] * 49 + [3]


def test_receipt_matcher_recomputes_only_batches_with_new_data(
    spark, tmp_path, rows_written
):
    job = ReceiptMatcher(spark, str(tmp_path))
    receipts_df = spark.createDataFrame(
        [(n, 1, "a", n, 1, 1, NOON, 200) for n in range(50)],
        SCHEMAS["delivery_receipts"],
    )
    hits_df = spark.createDataFrame(
        [(7, 1, NOON)], "batch_id bigint, batch_pos int, received_at timestamp"
    )
    job.store(job.transform(receipts_df, hits_df.limit(0)), "receipts")
    job.store(job.transform(receipts_df.limit(0), hits_df), "hit")
    assert rows_written("outcomes") == 50 + 1
    assert [row.confirmed for row in sorted(job.outcomes().collect())] == [
        n == 7 for n in range(50)
    ]
