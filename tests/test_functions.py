"""Test column functions against hand-picked cases and the Python standard library."""

import datetime
import urllib.parse

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitmill.functions import addresses, headers, text, urls, values
from tests.support import (
    batch_strategy,
    evaluate,
    text_strategy,
    parse_reference_address,
)


def assert_cases(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases), strict=True)) == cases


ADDRESS_STRATEGY = st.one_of(
    st.ip_addresses().map(str),
    st.ip_addresses(v=6).map(lambda address: address.exploded.upper()),
    text_strategy("1", "0", "255", "256", "01", ".", ".1", " ", "\n", "١"),
    text_strategy(
        "1:",
        "aB:",
        "0:0:0:",
        ":",
        "::",
        "ffff",
        "12345",
        "1.2.3.4",
        "%",
        "%eth0",
        "/",
        "g",
    ),
)


@given(batch_strategy(ADDRESS_STRATEGY))
def test_ip_address_parsing_matches_stdlib(spark, raw_addresses):
    def parse_address(column):
        return F.struct(
            addresses.is_ip_address(column, allow_scope=True),
            addresses.to_address_key(column),
        )

    def expected_key(address):
        return f"{address.version}{address.packed.hex()}"

    for raw_address, (is_valid, key) in zip(
        raw_addresses, evaluate(spark, parse_address, raw_addresses), strict=True
    ):
        address = parse_reference_address(raw_address)
        has_key = address is not None and "%" not in raw_address
        assert is_valid == (address is not None), raw_address
        assert key == (expected_key(address) if has_key else None), raw_address


def test_client_ip_uses_first_forwarded_hop_only_if_valid(spark):
    cases = {
        None: "peer",
        "": "peer",
        "-": "peer",
        "203.0.113.5": "203.0.113.5",
        "203.0.113.5, 10.0.0.1": "203.0.113.5",
        "203.0.113.5,10.0.0.1": "peer",
        "unknown, 203.0.113.5": "peer",
        "203.0.113.05": "peer",
        "2001:DB8::1": "2001:DB8::1",
        "fe80::1%eth0, ::1": "fe80::1%eth0",
    }
    assert_cases(
        spark, lambda header: addresses.client_ip(header, F.lit("peer")), cases
    )


def test_subnet_and_mask_keep_only_prefix_bits(spark):
    def subnet_and_mask(column):
        key = addresses.to_address_key(column)
        return F.array(addresses.to_subnet_cidr(key), addresses.mask_address(key))

    cases = {
        "192.0.2.7": ["192.0.2.0/24", "192.0.0.0"],
        "2001:DB8:A1::9": ["2001:0db8:00a1::/48", "2001:0db8:00a1::"],
        "::ffff:10.1.2.3": ["0000:0000:0000::/48", "0000:0000:0000::"],
        "192.0.2": [None, None],
    }
    assert_cases(spark, subnet_and_mask, cases)


def test_double_slashes_are_collapsed_once_and_only_if_uri_starts_with_them(spark):
    cases = {
        None: "",
        "//a//b": "/a/b",
        "/a//b": "/a//b",
        "///a": "//a",
        "//go?u=http://x": "/go?u=http:/x",
    }
    assert_cases(spark, urls.repair_slashes, cases)


@given(
    batch_strategy(
        text_strategy(
            *"/ // a .js ; ? # %zz | é /:".split(), " ", "\t", "\n", "\x01", " http:"
        )
    )
)
def test_uri_path_matches_stdlib(spark, uris):
    assert evaluate(spark, urls.uri_path, uris) == [
        urllib.parse.urlparse(uri).path for uri in uris
    ]


def test_uri_path_is_null_for_invalid_bracketed_host(spark):
    cases = {"//[::1]/a": "/a", "x://[::1]:80?q": "", "/[": "/["}
    cases |= dict.fromkeys(["//[::1/a", "x://h]/", "//[1.2.3.4]/"])
    assert_cases(spark, urls.uri_path, cases)


@given(
    batch_strategy(
        text_strategy(
            "a",
            "+",
            "%",
            "%2",
            "%25",
            "%C3",
            "%bc",
            "%ED",
            "%A0",
            "%80",
            "%F0",
            "%9F",
            "%E0",
            "ü",
            "=",
        )
    )
)
def test_query_parameter_decoding_matches_stdlib(spark, encoded):
    page_urls = [f"https://a.example/?aq=1&q={value}&q=2#q=3" for value in encoded]
    decoded = evaluate(
        spark, lambda url: urls.extract_query_parameter(url, "q"), page_urls
    )
    assert decoded == [urllib.parse.unquote_plus(value) for value in encoded]


def test_site_host_lowercases_and_strips_credentials_port_and_www(spark):
    cases = {
        "HTTP://u@p@WWW.A.example:80/x@y": "a.example",
        "x://www.www.b": "www.b",
        "x://É": "É",
        "a.example": "",
    }
    assert_cases(spark, urls.site_host, cases)


def test_timestamps_require_seconds_offset_and_valid_date(spark):
    cases = {
        "1970-01-01T00:00:01Z": 1,
        "1970-01-01T00:00:00+18:00": -18 * 3600,
        "2024-02-29T00:00:00-00:30": 1709166600,
        "1970-01-01T00:00:00+18:01": None,
        "2023-02-29T00:00:00Z": None,
        "2024-01-01T00:00:60Z": None,
        "2024-01-01T00:00:00": None,
        "2024-01-01T00:00:00Z\n": None,
        "2024-01-01 00:00:00Z": None,
    }
    assert_cases(spark, values.epoch_seconds, cases)


@given(batch_strategy(st.datetimes(datetime.datetime(2, 1, 1))))
def test_date_and_week_start_use_utc(spark, timestamps):
    def date_and_week_start(column):
        return F.array(
            values.to_utc_date(values.epoch_seconds(column)),
            values.to_utc_week_start(values.epoch_seconds(column)),
        )

    expected = [
        [ts.date(), ts.date() - datetime.timedelta(days=ts.weekday())]
        for ts in timestamps
    ]
    assert (
        evaluate(
            spark,
            date_and_week_start,
            [f"{ts.isoformat(timespec='seconds')}Z" for ts in timestamps],
        )
        == expected
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            values.status_code,
            {
                "100": 100,
                "599": 599,
                "099": None,
                "600": None,
                "200 ": None,
                "٢٠٠": None,
            },
        ),
        (
            values.byte_count,
            {"0": 0, "9" * 12: 10**12 - 1, "9" * 13: None, "-1": None, "": None},
        ),
        (
            values.milliseconds,
            {"0.120": 120, "999999.999": 999999999, "0.12": None, "1": None},
        ),
        (
            values.latitude,
            {
                "-90": -90.0,
                "46.9480": 46.948,
                "90.1": None,
                "1e1": None,
                "1.": None,
                "NaN": None,
            },
        ),
        (values.longitude, {"180.0": 180.0, "-181": None}),
    ],
)
def test_numeric_parsers_return_null_unless_entire_value_is_valid(
    spark, function, cases
):
    assert_cases(spark, function, cases)


def test_preferred_media_type_has_highest_q_value(spark):
    cases = {
        "text/plain;q=0.5, Application/LD%2bJSON": "application/ld+json",
        "a/b;q=0.9,c/d;q=0.90": "a/b",
        "a/b;q=0.9, c/d ; level=1; Q=x;q=0": "c/d",
        "a/b;q=0, html": None,
        "": None,
    }
    assert_cases(spark, headers.preferred_media_type, cases)


def test_mojibake_is_repaired_only_if_entire_value_is_valid_utf8(spark):
    cases = {
        "Z\xc3\xbcrich": "Zürich",
        "\xc3\x83\xc2\xbc": "\xc3\xbc",
        "Zürich": None,
        "Bern": None,
        "\xc3\xbcā": None,
    }
    assert_cases(spark, text.reassembled_utf8, cases)


def test_shingles_count_code_points(spark):
    cases = {"ab": [], "aaaa": ["aaa"], "a🦊b\nc": ["a🦊b", "🦊b\n", "b\nc"]}
    assert_cases(spark, lambda column: text.shingles(column, 3), cases)


def test_composite_key_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    pairs = [
        (None, None),
        ("", None),
        (None, ""),
        ("null", None),
        ("a", "b"),
        ("ab", ""),
        ('a","b', ""),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.select(
        text.fingerprint(text.composite_key("a", "b"))
    ).distinct().count() == len(pairs)
