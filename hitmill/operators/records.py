"""Parse raw log lines into records.

`from_json` ignores text after the first object and cannot distinguish a JSON null from a missing key.
Both cases matter here, and both are detected in a single parse by injecting members into the object:
defaults at the start, which are only overwritten by keys present in the line, and a sentinel at the
end, which is only read if the line's last brace is the one that closes the object.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.text import repair_escapes
from hitmill.functions.values import is_full_match
from hitmill.operators.projection import with_struct_fields
from hitmill.schema import LOG_FIELDS, build_string_ddl

# Fields for which an explicit null is handled differently from a missing key.
NULL_SENSITIVE_FIELDS = ("request_uri", "remote_addr", "http_accept")

# Random, so it cannot collide with input data. It never appears in the output.
_NONCE = secrets.token_hex(8)
_SENTINEL_FIELD = f"seal_{_NONCE}"
_CORRUPT_RECORD_COLUMN = f"corrupt_{_NONCE}"

_JSON_WHITESPACE = " \t\r\n"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse the raw `line` column, adding `parsed`, the 17 log fields and `explicit_null`.

    A line is marked as parsed if, after escape repair, it is exactly one strict JSON object; otherwise
    its fields are null. Unknown keys are ignored, and duplicate keys resolve to the last value.
    `explicit_null` is a struct that flags which of `NULL_SENSITIVE_FIELDS` were explicitly set to null.
    """
    decoded_df = _decode_json(lines_df, LOG_FIELDS)
    is_parsed = F.col("parsed")

    def extract_field(field: str) -> Column:
        is_present = (
            F.col(field) != _NONCE if field in NULL_SENSITIVE_FIELDS else F.lit(True)
        )
        return F.when(is_parsed & is_present, F.col(field)).alias(field)

    explicit_null = F.struct(
        *(
            (is_parsed & F.col(field).isNull()).alias(field)
            for field in NULL_SENSITIVE_FIELDS
        )
    )
    return decoded_df.select(
        *lines_df.columns,
        is_parsed,
        *map(extract_field, LOG_FIELDS),
        explicit_null.alias("explicit_null"),
    )


def filter_parsable_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rows that `parse_records` would mark as parsed, without decoding their values."""
    return _decode_json(lines_df, ()).filter("parsed").select(*lines_df.columns)


def _decode_json(lines_df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    line = F.col("line")
    trimmed = F.btrim(line, F.lit(_JSON_WHITESPACE))
    augmented_json = (
        F.when(
            line.startswith('{"') & line.endswith("}"),
            _inject_defaults_and_sentinel(line, fields, ","),
        )
        .when(
            is_full_match(trimmed, rf"\{{[{_JSON_WHITESPACE}]*\}}"),
            _inject_defaults_and_sentinel(trimmed, fields, ""),
        )
        .when(
            trimmed.startswith("{") & trimmed.endswith("}"),
            _inject_defaults_and_sentinel(trimmed, fields, ","),
        )
        .otherwise("{}")
    )
    record = F.from_json(
        repair_escapes(F.col("_json")),
        build_string_ddl((*fields, _SENTINEL_FIELD, _CORRUPT_RECORD_COLUMN)),
        _STRICT_JSON_OPTIONS,
    )
    decoded_df = with_struct_fields(
        lines_df.withColumn("_json", augmented_json), record
    )
    return decoded_df.withColumn(
        "parsed",
        F.col(_SENTINEL_FIELD).isNotNull() & F.col(_CORRUPT_RECORD_COLUMN).isNull(),
    )


def _inject_defaults_and_sentinel(
    json_object: Column, fields: tuple[str, ...], separator: str
) -> Column:
    defaults = "".join(
        f'"{field}":"{_NONCE}",' for field in fields if field in NULL_SENSITIVE_FIELDS
    )
    members = F.substring(
        json_object.cast("binary"), 2, F.octet_length(json_object) - 2
    ).cast("string")
    return F.concat(
        F.lit("{" + defaults), members, F.lit(f'{separator}"{_SENTINEL_FIELD}":""}}')
    )
