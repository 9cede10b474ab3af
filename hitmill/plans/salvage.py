"""Recover hits from quarantined lines whose JSON objects are concatenated, wrapped, prefixed or missing a field."""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.text import repair_escapes
from hitmill.operators.hits import classify_lines, select_kept_hits, with_day
from hitmill.plans.hit_store import ClassifiedLineTables
from hitmill.schema import ERROR_VERDICTS
from hitmill.settings import ImportSettings
from hitmill.storage.scratch import materialize

LOST = "lost"

# These fields default to an empty string when missing or null.
_OPTIONAL_FIELDS = (
    "http_x_forwarded_for",
    "remote_addr",
    "http_accept",
    "geoip_country_code",
)

_OBJECT_START = re.compile(r'\{[ \t\r\n]*["}]')

# By default, `json` accepts NaN and Infinity, which `int` rejects, and rejects very long integers, which `float` accepts.
_STRICT_NUMBER_OPTIONS = {"parse_constant": int, "parse_int": float}

# A parse error within this many characters of the end of the input may be due to truncation, e.g. mid-escape.
_MAX_TOKEN_LENGTH = 12


def recover_quarantined_lines(
    tables: ClassifiedLineTables, settings: ImportSettings
) -> DataFrame:
    """Repair quarantined lines, append their hits to `recovered`, and remove fully repaired lines from quarantine.

    Returns each record's `file_id`, `line_no`, `record_no`, `verdict` and `hit`. A line with no records yields
    one row with `record_no` 0 and the verdict `lost`. The exclusion rules still apply, and reruns are idempotent.
    """
    line_key = ["file_id", "line_no"]
    record_key = ["file_id", "line_no", "record_no"]
    quarantine = tables.quarantine.read()
    records = quarantine.select(
        *line_key,
        F.posexplode_outer(mended_records(F.col("line"))).alias("place", "line"),
    )
    records = records.withColumn(
        "record_no", F.coalesce(F.col("place") + 1, F.lit(0))
    ).drop("place")
    verdict = F.when(F.col("record_no") == 0, LOST).otherwise(F.col("verdict"))
    classified = classify_lines(
        records, settings.active_rules, settings.site_id
    ).withColumn("verdict", verdict)
    classified = materialize(
        classified.select(*record_key, "verdict", "hit"), "salvaged"
    )

    hits = with_day(select_kept_hits(classified))
    tables.recovered.append(
        hits.join(
            tables.recovered.read(tables.recovered.partitions_of(hits)),
            record_key,
            "left_anti",
        )
    )
    tables.quarantine.replace(
        quarantine.join(
            classified.filter(F.col("verdict").isin(LOST, *ERROR_VERDICTS)),
            line_key,
            "left_semi",
        )
    )
    return classified


def mended_records(line: Column) -> Column:
    """Extract a line's complete JSON objects that have a `request_uri`, as strings with optional fields filled in."""

    @F.arrow_udf("array<string>")
    def extract_records(lines: pa.Array) -> pa.Array:
        return pa.array(
            [[*_recover_records(text or "")] for text in lines.to_pylist()],
            pa.list_(pa.string()),
        )

    return extract_records(F.make_valid_utf8(repair_escapes(line)))


def _recover_records(line: str) -> Iterator[str]:
    decoder = json.JSONDecoder(**_STRICT_NUMBER_OPTIONS)
    position = 0
    while start_match := _OBJECT_START.search(line, position):
        members, position = _parse_object_at(decoder, line, start_match.start())
        if isinstance(members.get("request_uri"), str):
            # The last duplicate key wins, so appending the defaults preserves every other value verbatim.
            default_members = "".join(
                f',"{field}":""'
                for field in _OPTIONAL_FIELDS
                if members.get(field) is None
            )
            yield f"{line[start_match.start() : position - 1]}{default_members}}}"


def _parse_object_at(
    decoder: json.JSONDecoder, line: str, start: int
) -> tuple[dict, int]:
    """Parse the JSON object at `start`, returning its members (empty on failure) and the offset to resume from.

    Building a decode error takes time linear in the text before it, so decode a window that grows as needed.
    """
    window_size = 1024
    while True:
        try:
            members, length = decoder.raw_decode(line[start : start + window_size])
            return members, start + length
        except json.JSONDecodeError as error:
            maybe_truncated = (
                error.pos >= window_size - _MAX_TOKEN_LENGTH
                or error.msg.startswith("Unterminated string")
            )
            if not maybe_truncated or start + window_size >= len(line):
                return {}, start + 1
        except (ValueError, RecursionError):
            return {}, start + 1
        window_size *= 4
