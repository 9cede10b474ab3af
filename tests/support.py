"""Test helpers for building small inputs and comparing results."""

import contextlib
import datetime
import io
import ipaddress
import itertools
import json
import math
import re
import uuid
from collections import Counter
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from hitmill.limits import BROADCAST_ROWS, HOT_GROUP_ROWS
from hitmill.queries.sql import load_statement
from hitmill.schema import LOG_FIELDS, build_string_ddl
from hitmill.sources.tables import SCHEMAS
from hitmill.storage import files

# Force large-scale plans even on small tables: split skewed groups and never broadcast a table that can grow.
LARGE_SCALE_PLAN_SETTINGS = {
    HOT_GROUP_ROWS.setting: "3",
    BROADCAST_ROWS.setting: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# A synthetic request that matches no exclusion rule.
SAMPLE_REQUEST = {
    "request_id": "r1",
    "time_iso8601": "2024-03-01T00:30:00+01:00",
    "remote_addr": "198.51.100.9",
    "http_x_forwarded_for": "203.0.113.5, 10.0.0.1",
    "scheme": "https",
    "http_host": "www.example.org",
    "request_uri": "//items//42",
    "status": "200",
    "bytes_sent": "5120",
    "request_time": "0.120",
    "http_referer": "https://ref.example/",
    "http_user_agent": "curl/8.5.0",
    "http_accept": "application/ld+json",
    "geoip_country_code": "CH",
    "geoip_city": "Bern",
    "geoip_latitude": "46.9480",
    "geoip_longitude": "7.4474",
}


def make_log_line(*omitted_keys, **changed):
    """Serialize `SAMPLE_REQUEST` as a JSON line, dropping `omitted_keys` and applying the overrides in `changed`."""
    return json.dumps(
        {
            key: value
            for key, value in (SAMPLE_REQUEST | changed).items()
            if key not in omitted_keys
        }
    )


def records(spark, *overrides):
    """Build a DataFrame with one numbered record per dict of overrides to `SAMPLE_REQUEST`."""
    rows = [
        {"record_id": record_id, **SAMPLE_REQUEST, **override}
        for record_id, override in enumerate(overrides)
    ]
    return spark.createDataFrame(
        rows, f"record_id bigint, {build_string_ddl(LOG_FIELDS)}"
    )


def lines(spark, *texts):
    """Build a `log_lines` DataFrame with the given strings as the lines of a single file."""
    return spark.createDataFrame(
        [(1, line_no, text) for line_no, text in enumerate(texts, 1)],
        SCHEMAS["log_lines"],
    )


def evaluate(spark, column_fn, texts):
    """Apply a column function to the given strings and return the results in input order."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(df["text"])).collect()]


def text_strategy(*fragments):
    """Return a Hypothesis strategy for strings concatenated from the given fragments."""
    return st.lists(st.sampled_from(fragments), max_size=8).map("".join)


def batch_strategy(strategy, size=150):
    """Return a strategy for fixed-size batches of examples, since one Spark job per example would be slow."""
    return st.lists(strategy, min_size=size, max_size=size)


def read_stored_rows(data_dir, table):
    """Read a warehouse table as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def run_sql(data_dir, statement):
    """Run a DuckDB statement against a warehouse and return its rows as dicts."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def query_shared_sql(data_dir, name, columns, where="true"):
    """Select columns from one of the shared statements that the queries' SQL is built from."""
    return run_sql(
        data_dir,
        f"SELECT {columns} FROM ({load_statement(f'shared/{name}')}) WHERE {where}",
    )


def get_explain_output(df, mode="simple"):
    """Return the query plan that `explain` prints."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def parse_reference_address(text):
    """Parse an IP address with the standard library, returning None if it is invalid."""
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


def assert_matches_sql(df, data_dir, name):
    """Assert that a DataFrame matches the result of running the named SQL statement against a warehouse."""
    assert_same_rows(collect_dicts(df), run_sql(data_dir, load_statement(name)))


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_non_float_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _normalize_row(row):
    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime.datetime) and value.tzinfo
        return (
            value.astimezone(datetime.UTC).replace(tzinfo=None)
            if is_tz_aware
            else value
        )

    return {name: to_naive_utc(value) for name, value in row.items()}


def _non_float_sort_key(row):
    return [repr(value) for value in row.values() if not isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


@contextlib.contextmanager
def spark_settings(spark, settings):
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextlib.contextmanager
def untuned_scans(spark):
    """Use Spark's default file listing and splitting. Yield a list that is filled with per-stage task counts on exit."""
    config_keys = (
        "spark.sql.files.openCostInBytes",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    )
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    with spark_settings(spark, {key: spark.conf.get(key) for key in config_keys}):
        for key in config_keys:
            spark.conf.unset(key)
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            yield task_counts
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert not any(spark.conf.get(key, None) for key in config_keys)
    status_tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in status_tracker.getJobIdsForGroup(job_group)
        for stage_id in status_tracker.getJobInfo(job_id).stageIds
    )
    task_counts.extend(
        info.numTasks for info in map(status_tracker.getStageInfo, stage_ids) if info
    )


@contextlib.contextmanager
def scratch_scans():
    """Yield a Counter of scratch directory scans, by label, in the plans of the Parquet writes made in the block."""
    original_write = DataFrameWriter.parquet
    scan_counts = Counter()

    def count_scans_and_write(writer, *args, **kwargs):
        with spark_settings(
            writer._spark, {"spark.sql.maxMetadataStringLength": "2000"}
        ):
            scan_counts.update(
                re.findall(
                    r"FileScan parquet .*/([a-z-]+)-[0-9a-f]{12}\]",
                    get_explain_output(writer._df),
                )
            )
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", count_scans_and_write):
        yield scan_counts


@contextlib.contextmanager
def stopped_at_commit(number, raised=InterruptedError):
    """Simulate a crash just before the block's n-th table commit is published, and expect the block to fail."""
    original_publish = files.publish_text
    call_counter = itertools.count(1)

    def publish_or_raise(*args):
        if next(call_counter) == number:
            raise InterruptedError("stopped by the test")
        original_publish(*args)

    with mock.patch.object(files, "publish_text", publish_or_raise), pytest.raises(
        raised, match="stopped by the test"
    ):
        yield
