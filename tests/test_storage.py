"""Tests for scratch space, stored tables, and jobs that must recover from an interrupted run."""

import datetime
import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hitmill.plans.hit_exports import BATCHES_PER_VOLUME, export_in_time_order
from hitmill.plans.hit_store import HitStore
from hitmill.plans.hit_upkeep import (
    DailyRollup,
    purge_excluded,
    write_partitioned_by_day,
    deduplicate_resent_hits,
)
from hitmill.plans.request_tables import RequestTable, write_typed_requests
from hitmill.plans.sites import prepare_site_imports
from hitmill.queries.imports import load_import_settings
from hitmill.queries.sql import load_statement
from hitmill.schema import HIT_FIELDS
from hitmill.sources.tables import (
    read_archive,
    read_hits,
    read_requests,
    read_rules,
    read_table,
)
from hitmill.storage.scratch import materialize, new_scratch_path, scratch_scope
from hitmill.storage.table import StoredTable
from tests.support import assert_matches_sql, records, run_sql, stopped_at_commit

MONDAY = datetime.date(2024, 1, 1)
TUESDAY = datetime.date(2024, 1, 2)


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path / "table"), "day date, n bigint", partition_by="day"
    )
    assert table.read().collect() == []
    table.append(
        spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2), (None, 3)], table.schema),
        load="first",
    )
    return table


def numbers(df):
    return sorted(row.n for row in df.collect())


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_data(spark):
    unscoped_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        materialize(spark.range(3), "passing")
    names = {
        path.name.split("-")[0]
        for path in Path(spark.conf.get("spark.checkpoint.dir")).glob("hitmill-*/*")
    }
    assert ("lasting" in names, "passing" in names, unscoped_df.count()) == (
        True,
        False,
        3,
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_partition_overwrite_preserves_other_partitions_and_existing_readers(
    spark, table
):
    snapshot_df = table.read()
    tuesday_files = table.read([str(TUESDAY)]).inputFiles()
    table.replace(
        spark.createDataFrame([(MONDAY, 4)], table.schema),
        partitions=[str(MONDAY), None],
    )
    assert (numbers(snapshot_df), numbers(table.read())) == ([1, 2, 3], [2, 4])
    assert table.read([str(TUESDAY)]).inputFiles() == tuesday_files


def test_extreme_date_partitions_can_be_written_and_replaced(spark, tmp_path):
    timestamps = [
        "0001-01-01T00:00:00+01:00",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59-01:00",
    ]
    table = write_typed_requests(
        records(spark, *({"time_iso8601": ts} for ts in timestamps)), str(tmp_path)
    )
    days = table.partitions_of(table.read())
    assert days == {"0000-12-31", "1582-10-10", "+10000-01-01"}
    table.replace(table.read().limit(0), days)
    assert table.read().isEmpty()


def test_loads_are_idempotent_and_atomic(table):
    table.append(table.read(), load="first")
    with stopped_at_commit(1):
        table.replace(table.read().limit(1), load="second")
    assert (numbers(table.read()), table.has_load("second")) == ([1, 2, 3], False)


def test_hit_store_is_consistent_after_interrupted_repeated_and_reordered_runs(
    spark, odd_dir, tmp_path
):
    archive = read_archive(spark, odd_dir)
    settings = load_import_settings(spark, odd_dir)
    store = HitStore(spark, str(tmp_path))
    store.add(
        replace(archive, files=archive.files.filter("file_id % 2 = 1")),
        settings,
        replace_paths=True,
    )
    with stopped_at_commit(2):
        store.add(archive, settings, replace_paths=True)
    for _ in range(2):
        store.add(archive, settings, replace_paths=True)
    assert_matches_sql(store.paths(), odd_dir, "import_incremental")
    failed_ids = {
        row["file_id"]
        for row in run_sql(odd_dir, load_statement("validate_log_files"))
        if row["state"] != "accepted"
    }
    assert {row.file_id for row in store.not_imported.read().collect()} == failed_ids


def test_request_upsert_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    table = RequestTable(spark, str(tmp_path))
    for remainder in (1, 0, 1):
        table.merge(
            read_requests(spark, odd_dir).filter(F.col("record_id") % 2 == remainder)
        )
    columns = (
        "record_id",
        "request_id",
        "status",
        "bytes_sent",
        "copies",
        "first_received_at",
    )
    assert_matches_sql(table.read().select(*columns), odd_dir, "upsert_requests")


def test_daily_rollup_does_not_double_count(spark, odd_dir, tmp_path):
    rollup = DailyRollup(spark, str(tmp_path))
    even_df, odd_df = (
        read_hits(spark, odd_dir).filter(F.col("hit_id") % 2 == remainder)
        for remainder in (0, 1)
    )
    with stopped_at_commit(2):
        rollup.merge(even_df)
    for batch_df in (odd_df, even_df, odd_df):
        rollup.merge(batch_df)
    assert_matches_sql(rollup.summary.read(), odd_dir, "upsert_daily_rollup")


def test_purge_and_deduplication_are_idempotent(spark, odd_dir, tmp_path):
    hits_df = read_hits(spark, odd_dir)
    rules = read_rules(spark, odd_dir)
    table = write_partitioned_by_day(hits_df, str(tmp_path))
    purge_excluded(table, rules)
    assert purge_excluded(table, rules).filter("hits_before != hits_after").isEmpty()
    assert table.read().drop("day").exceptAll(hits_df).isEmpty()
    assert (
        deduplicate_resent_hits(deduplicate_resent_hits(hits_df))
        .filter("copies > 1")
        .isEmpty()
    )


def test_batches_are_partitioned_by_site(spark, odd_dir, tmp_path):
    sites_df = read_table(spark, odd_dir, "site_settings")
    rules = read_rules(spark, odd_dir)
    report = prepare_site_imports(
        read_archive(spark, odd_dir), sites_df, rules, str(tmp_path / "out")
    ).collect()
    for site_id in ("1", "2"):
        files = (tmp_path / "out" / f"idsite={site_id}").glob("part-*")
        batches = [
            json.loads(line)["body"]["requests"]
            for file in files
            for line in file.read_bytes().splitlines()
        ]
        assert (
            len(batches)
            == sum(row.batches for row in report if row.idsite == site_id)
            > 0
        )
        assert (
            max(map(len, batches))
            == sites_df.filter(F.col("site_id") == site_id).first().batch_size
        )
        assert {hit["idsite"] for batch in batches for hit in batch} == {site_id}


def test_export_contains_all_hits_unchanged_in_time_order(spark, odd_dir, tmp_path):
    export_in_time_order(read_hits(spark, odd_dir), str(tmp_path / "out"), batch_size=5)
    volume_files = sorted((tmp_path / "out" / "idsite=1").glob("volume=*/part-*"))
    bodies = [
        json.loads(line)
        for file in volume_files
        for line in file.read_bytes().splitlines()
    ]
    exported_hits = [hit for body in bodies for hit in body["requests"]]
    ordered_hits_sql = f"FROM ({load_statement('shared/typed_hits')}) WHERE idsite = '1' ORDER BY instant NULLS LAST, hit_id"
    assert len(exported_hits) > 5 * BATCHES_PER_VOLUME
    assert exported_hits == run_sql(
        odd_dir, f"SELECT {', '.join(HIT_FIELDS)} {ordered_hits_sql}"
    )
