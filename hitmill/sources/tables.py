"""Readers for the log warehouse's Parquet tables, with explicit schemas."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.rules import RuleSet
from hitmill.schema import HIT_FIELDS, LOG_FIELDS, build_string_ddl
from hitmill.sources.log_files import TableLogs
from hitmill.storage import files

_MIN_SPLIT_BYTES = 4 << 20

SCHEMAS = {
    # Files submitted for import; the same path may have been shipped several times.
    "log_files": "file_id bigint, path string, site_id bigint, arrived_at timestamp, readable boolean",
    # Raw lines of those files. Line numbers increase in file order and may have gaps.
    "log_lines": "file_id bigint, line_no bigint, line string",
    # Small log files uploaded whole, as binary content.
    "log_uploads": "upload_id bigint, file_name string, content binary",
    # Unfiltered requests from a log store, parsed into fields; null means the key was missing.
    "access_log": f"record_id bigint, received_at timestamp, {build_string_ddl(LOG_FIELDS)}",
    # Hits stored by the tracker, each with its batch and its position in that batch.
    "tracked_hits": f"hit_id bigint, batch_id bigint, batch_pos int, received_at timestamp, {build_string_ddl(HIT_FIELDS)}",
    # The sender's log of previous imports: one receipt per POST, with a null status if there was no response.
    "delivery_receipts": (
        "receipt_id bigint, run_id bigint, source_file string, batch_id bigint, attempt bigint, "
        "n_hits int, sent_at timestamp, http_status int"
    ),
    # Responses to replay in a simulated import. POSTs that are not listed succeed.
    "tracker_replies": "file_id bigint, batch_no bigint, attempt bigint, http_status int",
    # Visitors manually labelled as bots or humans; `holdout` marks the test set.
    "visitor_labels": "cip string, ua string, automated boolean, holdout boolean",
    # Active exclusion rules.
    "exclusion_rules": "rule_id bigint, kind string, pattern string",
    # Proposed changes to those rules.
    "rule_changes": (
        "change_id bigint, rule_id bigint, changed_at timestamp, deleted boolean, kind string, pattern string"
    ),
    # Per-site batch size and rule lists.
    "site_settings": (
        "site_id bigint, batch_size int, exclude_bots boolean, "
        "paths array<string>, extensions array<string>, addresses array<string>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as `<name>.parquet` in `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unfiltered requests, already parsed into the 17 log fields."""
    return _read_repartitioned(spark, data_dir, "access_log", ["record_id"])


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hits stored by the tracker."""
    return read_table(spark, data_dir, "tracked_hits")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered raw lines of the archived log files."""
    return _read_repartitioned(spark, data_dir, "log_lines", ["file_id", "line_no"])


def read_rules(spark: SparkSession, data_dir: str) -> RuleSet:
    """Read the active exclusion rules."""
    return RuleSet.from_table(read_table(spark, data_dir, "exclusion_rules"))


def read_archive(spark: SparkSession, data_dir: str) -> TableLogs:
    """Read the archived log files with their numbered lines."""
    return TableLogs(
        read_table(spark, data_dir, "log_files"), read_lines(spark, data_dir)
    )


def split_by_arrival(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rows into those received before `cutoff` and those received at or after it."""
    is_before_cutoff = F.col("received_at") < cutoff
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def _read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Repartition a table too small to be read by all cores, as parsing and matching cost far more than the shuffle."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    has_few_files = len(df.inputFiles()) < num_cores
    is_small = (
        has_few_files
        and files.size(spark, f"{data_dir}/{name}.parquet")
        < num_cores * _MIN_SPLIT_BYTES
    )
    return df.repartition(num_cores, *partition_cols) if is_small else df
