"""Log quality checks: field profiling, bad lines, overlapping files, ingestion delays and coverage gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.text import fingerprint, repair_escapes
from hitmill.functions.urls import normalize_host
from hitmill.functions.values import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_WEEK,
    is_full_match,
    total,
)
from hitmill.operators.hits import classify_lines, filter_valid_times
from hitmill.operators.projection import with_computed
from hitmill.operators.records import filter_parsable_lines
from hitmill.operators.skew import SkewedTable
from hitmill.operators.spans import aggregate_bucket_spans, merge_spans
from hitmill.rules import RuleSet
from hitmill.schema import ERROR_VERDICTS, KEPT_VERDICT, LOG_FIELDS
from hitmill.sources.log_files import TableLogs
from hitmill.storage.scratch import materialize

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_PLAIN_STRING_BODY = r'(?:[^"\\\x00-\x1F]++|\\x[0-9A-Fa-f]{2})*+'


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count lines and files per top-level key and JSON type, reporting absent log fields as `missing`.

    Each line is first normalized to its shape by emptying string values and truncating numbers.
    A file has few distinct shapes, so only those are shuffled and exploded. Most lines have the
    standard shape, which a single regex detects at a fraction of the cost of parsing them.
    """
    line = F.col("line")
    # A standard line is valid JSON regardless of its values, so give the parser an empty object instead.
    is_standard = is_full_match(
        line, rf"\{{{_standard_json_members(_PLAIN_STRING_BODY)}\}}"
    )
    flagged_lines = with_computed(lines, usual=is_standard).withColumn(
        "line", F.when(F.col("usual"), "{}").otherwise(line)
    )
    token_pattern = (
        rf'("{_STRING_BODY}")(?=\s*+:)|("){_STRING_BODY}(")|([0-9])[0-9.eE+-]*+'
    )
    normalized_line = F.regexp_replace(repair_escapes(line), token_pattern, "$1$2$3$4")
    shape = F.when(F.col("usual"), f"{{{_standard_json_members('')}}}").otherwise(
        normalized_line
    )
    shape_counts = (
        filter_parsable_lines(flagged_lines)
        .groupBy("file_id", shape.alias("shape"))
        .count()
    )
    parsed_shapes = with_computed(
        shape_counts, members=F.map_entries(F.from_json("shape", "map<string, string>"))
    )
    return (
        parsed_shapes.select(
            "file_id", "count", F.inline(_extract_field_types(F.col("members")))
        )
        .groupBy("field", "json_type")
        .agg(
            F.sum("count").alias("n_lines"),
            F.count_distinct("file_id").alias("n_files"),
            F.min("file_id").alias("first_file_id"),
        )
    )


def _standard_json_members(value: str) -> str:
    return ",".join(f'"{field}":"{value}"' for field in LOG_FIELDS)


def _extract_field_types(members: Column) -> Column:
    """Return the JSON type of each key in a shape and of each log field. Duplicate keys use their last value."""
    reversed_members = F.reverse(members)

    def infer_field_type(field: Column) -> Column:
        position = F.array_position(reversed_members["key"], field).cast("int")
        value = F.get(reversed_members, position - 1)["value"]
        json_type = (
            F.when(position == 0, "missing")
            .when(value.isNull(), "null")
            .when(value == "", "string")
            .when(value.isin("true", "false"), "boolean")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .otherwise("number")
        )
        return F.struct(field.alias("field"), json_type.alias("json_type"))

    return F.transform(
        F.array_union(members["key"], F.lit(list(LOG_FIELDS))), infer_field_type
    )


def find_overlapping_files(lines: DataFrame) -> DataFrame:
    """For each file, find the earlier files whose lines it duplicates.

    Each distinct line is attributed to the first file that contains it, so n copies produce n - 1 rows
    rather than all pairs. Only fingerprints are shuffled, not the line text.
    """
    fingerprints = (
        lines.filter(F.col("line") != "")
        .groupBy(fingerprint(F.col("line")).alias("text"), "file_id")
        .agg(
            F.count("*").alias("lines"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )
    fingerprints = materialize(fingerprints, "line-fingerprints")
    origins = fingerprints.groupBy("text").agg(
        F.min("file_id").alias("origin_file_id"), F.count("*").alias("holders")
    )
    overlaps = (
        SkewedTable(fingerprints, ["text"])
        .join(origins.filter(F.col("holders") > 1))
        .filter(F.col("file_id") != F.col("origin_file_id"))
        .groupBy("file_id", "origin_file_id")
        .agg(
            F.sum("lines").alias("shared_lines"),
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
    )
    line_counts = fingerprints.groupBy("file_id").agg(F.sum("lines").alias("size"))
    return (
        overlaps.join(line_counts, "file_id")
        .withColumn("share", F.col("shared_lines") / F.col("size"))
        .drop("size")
    )


def rejection_causes(logs: TableLogs, rules: RuleSet) -> DataFrame:
    """Count the bad lines, affected files and blocked hits for each rejection `reason`.

    `sole_cause_files` counts files with no other error, so fixing this one would unblock `recoverable_hits`.
    """
    reason_counts = (
        classify_lines(logs.lines, rules, site_id="")
        .filter(F.col("verdict").isin(KEPT_VERDICT, *ERROR_VERDICTS))
        .groupBy("file_id", "reason")
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("line_no"))
        .join(logs.files.filter("readable"), "file_id", "left_semi")
    )
    # Each file now has one row per reason, plus a row with a null reason for its kept lines.
    file_window = Window.partitionBy("file_id")
    hit_count = F.sum(F.when(F.isnull("reason"), F.col("lines"))).over(file_window)
    is_sole_cause = F.count("reason").over(file_window) == 1
    example = F.min(F.struct("file_id", "line_no"))
    return (
        reason_counts.withColumns({"hits": hit_count, "sole": is_sole_cause})
        .filter(F.isnotnull("reason"))
        .groupBy("reason")
        .agg(
            F.sum("lines").alias("bad_lines"),
            F.count("*").alias("files"),
            F.count_if("sole").alias("sole_cause_files"),
            total(F.when(F.col("sole"), F.col("hits"))).alias("recoverable_hits"),
            example["file_id"].alias("example_file_id"),
            example["line_no"].alias("example_line_no"),
        )
    )


def shipping_delays(
    requests: DataFrame,
    thresholds: Sequence[int] = (
        60,
        600,
        2 * SECONDS_PER_HOUR,
        SECONDS_PER_DAY,
        SECONDS_PER_WEEK,
    ),
) -> DataFrame:
    """Count each host's requests per ingestion delay bucket, with the cumulative share that has arrived.

    `within_seconds` is the bucket's upper bound, or null for delays above every threshold.
    Use this to estimate how much late data a stream's `horizon` would drop.
    """
    delay = F.unix_seconds("received_at") - F.col("instant")
    delay_bucket = F.coalesce(
        *(F.when(delay <= threshold, threshold) for threshold in sorted(thresholds))
    )
    bucket_counts = (
        filter_valid_times(requests, "time_iso8601")
        .groupBy("http_host", delay_bucket.alias("within_seconds"))
        .agg(F.count("*").alias("requests"), F.max(delay).alias("longest_delay"))
    )
    host_window = Window.partitionBy("http_host")
    cumulative_requests = F.sum("requests").over(
        host_window.orderBy(F.asc_nulls_last("within_seconds"))
    )
    return bucket_counts.withColumn(
        "arrived_share", cumulative_requests / F.sum("requests").over(host_window)
    )


def find_coverage_gaps(
    requests: DataFrame, threshold_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between consecutive requests to the same host."""
    raw_host_spans = aggregate_bucket_spans(
        filter_valid_times(requests, "time_iso8601"),
        ["http_host"],
        "instant",
        threshold_seconds,
        {},
    )
    host_spans = with_computed(
        raw_host_spans, host=normalize_host(F.col("http_host"))
    ).filter(F.col("host") != "")
    previous_end = F.lag("end").over(Window.partitionBy("host").orderBy("start"))
    return (
        merge_spans(host_spans, ["host"], threshold_seconds, {})
        .withColumn("silent_since", previous_end)
        .filter(F.col("silent_since").isNotNull())
        .select(
            "host",
            F.timestamp_seconds("silent_since").alias("gap_start"),
            F.timestamp_seconds("start").alias("gap_end"),
            (F.col("start") - F.col("silent_since")).alias("gap_seconds"),
        )
    )
