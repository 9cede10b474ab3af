"""Transform requests into tracker hits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.headers import format_accept_dimension
from hitmill.functions.urls import build_page_url
from hitmill.functions.values import epoch_seconds, to_utc_date
from hitmill.operators.filters import with_verdicts
from hitmill.operators.projection import with_computed
from hitmill.operators.records import parse_records
from hitmill.rules import RuleSet
from hitmill.schema import ERROR_VERDICTS, HIT_FIELDS, KEPT_VERDICT

# Hit fields that are copied unchanged from a log field.
COPIED_FIELDS = {
    "urlref": "http_referer",
    "ua": "http_user_agent",
    "dimension2": "status",
    "cdt": "time_iso8601",
    "city": "geoip_city",
    "lat": "geoip_latitude",
    "long": "geoip_longitude",
    "pf_srv": "request_time",
    "bw_bytes": "bytes_sent",
}

# Protocol flags set on every hit: API version 1, record the hit, bypass the queue, skip hostname lookups.
PROTOCOL_FLAGS = {"apiv": "1", "rec": "1", "queuedtracking": "0", "dp": "1"}


def hit_columns(site_id: str | Column) -> list[Column]:
    """Return the 18 string columns of a hit, derived from a record with request parts."""
    fields = {
        "url": build_page_url(F.col("scheme"), F.col("http_host"), F.col("uri")),
        "dimension1": format_accept_dimension(F.col("http_accept")),
        "cip": F.col("client_ip"),
        "country": F.lower("geoip_country_code"),
        "idsite": F.lit(site_id).cast("string"),
        **{name: F.col(source) for name, source in COPIED_FIELDS.items()},
        **{name: F.lit(value) for name, value in PROTOCOL_FLAGS.items()},
    }
    return [fields[name].alias(name) for name in HIT_FIELDS]


def classify_lines(lines_df: DataFrame, rules: RuleSet, site_id: str) -> DataFrame:
    """Parse and classify raw lines, adding `verdict`, `rule_id`, `reason` and, for kept lines, the `hit` struct."""
    return with_verdicts(parse_records(lines_df), rules).select(
        *lines_df.columns, *outcome_columns(site_id)
    )


def outcome_columns(site_id: str | Column) -> list[Column]:
    """Return the columns needed downstream: `verdict`, `rule_id`, `reason` and, for kept records, `hit`."""
    hit = F.when(F.col("verdict") == KEPT_VERDICT, F.struct(*hit_columns(site_id)))
    return [F.col("verdict"), F.col("rule_id"), F.col("reason"), hit.alias("hit")]


def select_kept_hits(classified_df: DataFrame) -> DataFrame:
    """Return the kept lines with the `hit` struct flattened and the raw text and verdict columns dropped."""
    kept_df = classified_df.filter(F.col("verdict") == KEPT_VERDICT)
    return kept_df.select("*", "hit.*").drop(
        "line", "verdict", "rule_id", "reason", "hit"
    )


def filter_bad_lines(classified_df: DataFrame) -> DataFrame:
    """Return the classified lines that are malformed or missing a required field."""
    return classified_df.filter(F.col("verdict").isin(*ERROR_VERDICTS))


def with_day(hits_df: DataFrame) -> DataFrame:
    """Add `day`, the UTC date of each hit, or null if its timestamp is invalid."""
    return hits_df.withColumn("day", to_utc_date(epoch_seconds(F.col("cdt"))))


def filter_valid_times(df: DataFrame, time_column: str) -> DataFrame:
    """Return the hits or records with a valid timestamp, adding it as `instant` in epoch seconds."""
    return with_computed(df, instant=epoch_seconds(F.col(time_column))).filter(
        F.col("instant").isNotNull()
    )
