"""Tests for parsing raw log lines. The malformed lines are synthetic."""

import json

from hypothesis import given

from hitmill.operators.records import (
    NULL_SENSITIVE_FIELDS,
    filter_parsable_lines,
    parse_records,
)
from hitmill.schema import LOG_FIELDS
from tests.support import (
    SAMPLE_REQUEST,
    batch_strategy,
    collect_dicts,
    text_strategy,
    lines,
    make_log_line,
)


def parse_to_dicts(spark, *texts):
    return collect_dicts(parse_records(lines(spark, *texts)))


def is_single_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(
            json.loads(line.replace("\\x", "\\u00"), parse_constant=reject_constant),
            dict,
        )
    except ValueError:
        return False


def test_parses_all_log_fields(spark):
    (record,) = parse_to_dicts(
        spark, make_log_line(unknown={"status": "nested"}, Status="other case")
    )
    assert record["parsed"]
    assert {field: record[field] for field in LOG_FIELDS} == SAMPLE_REQUEST


def test_decodes_each_byte_escape_to_one_code_point(spark):
    cities = [r"a\x22b", r"Z\xC3\xBCrich", r"a\\xb"]
    records = parse_to_dicts(spark, *(f'{{"geoip_city":"{city}"}}' for city in cities))
    assert [record["geoip_city"] for record in records] == [
        'a"b',
        "Z\xc3\xbcrich",
        "a\\u00b",
    ]


def test_casts_numbers_and_booleans_to_strings_and_keeps_last_duplicate_key(spark):
    (record,) = parse_to_dicts(
        spark,
        '{"status":404,"status":200,"scheme":true,"http_host":"a","http_host":null}',
    )
    assert (record["status"], record["scheme"], record["http_host"]) == (
        "200",
        "true",
        None,
    )


def test_distinguishes_explicit_null_from_missing_key(spark):
    missing, null = parse_to_dicts(
        spark,
        make_log_line(*NULL_SENSITIVE_FIELDS),
        make_log_line(**dict.fromkeys(NULL_SENSITIVE_FIELDS)),
    )
    for field in NULL_SENSITIVE_FIELDS:
        assert (missing[field], missing["explicit_null"][field]) == (None, False)
        assert (null[field], null["explicit_null"][field]) == (None, True)


def test_fields_are_null_unless_line_is_single_json_object(spark):
    valid = make_log_line()
    malformed = [
        "",
        " ",
        "null",
        "[1]",
        f"[{valid}]",
        valid[:-1],
        valid[:40],
        valid + valid,
        valid + "]",
        valid + "}",
        valid + ",{}",
    ]
    malformed += [
        valid.replace('"', "'"),
        valid.replace("Bern", r"\xZZ"),
        valid.replace("Bern", "\t"),
        "{",
        "}",
        "{,}",
    ]
    for record in parse_to_dicts(spark, *malformed):
        assert not record["parsed"], record["line"]
        assert {record[field] for field in LOG_FIELDS} == {None}


@given(
    batch_strategy(
        text_strategy(" ", *r'"a":1 "status":"x" "b": , { } [ ] " \ NaN 0 \x41'.split())
    )
)
def test_parsable_lines_match_strict_json_parser(spark, fragments):
    texts = (
        [f"{{{fragment}}}" for fragment in fragments]
        + [f' {{"status":{fragment}}}' for fragment in fragments]
        + fragments
    )
    expected = [text for text in texts if is_single_json_object(text)]
    assert [
        record["line"] for record in parse_to_dicts(spark, *texts) if record["parsed"]
    ] == expected
    assert [
        row.line for row in filter_parsable_lines(lines(spark, *texts)).collect()
    ] == expected
