"""Tests for exclusion rules, their matchers and the filter chain."""

import fnmatch
import ipaddress
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitmill.defaults import BOT_SIGNATURES, STATIC_EXTENSIONS
from hitmill.functions.addresses import to_address_key
from hitmill.functions.globs import matches_any_glob, parse_globs
from hitmill.functions.matching import (
    matching_globs,
    matching_signatures,
    matching_suffixes,
)
from hitmill.functions.regexes import extract_required_literals
from hitmill.limits import CONFIGURATION_ROWS, INLINE_ADDRESS_RULES
from hitmill.operators.filters import with_network_outcome, with_verdicts
from hitmill.operators.hits import classify_lines
from hitmill.operators.networks import with_network_rules
from hitmill.rules import RuleSet
from hitmill.sources.tables import SCHEMAS
from tests.support import (
    batch_strategy,
    collect_dicts,
    evaluate,
    text_strategy,
    lines,
    make_log_line,
    records,
    spark_settings,
)

pytestmark = pytest.mark.filterwarnings("ignore::FutureWarning")


@pytest.fixture(scope="module")
def rules(spark):
    cidr_blocks = [
        "10.0.0.0/8",
        "10.1.0.0/16",
        "192.0.2.7",
        "198.51.100.0/30",
        "2001:db8:bad::/48",
    ]
    return RuleSet.from_lists(
        ["/ignored/path*"], STATIC_EXTENSIONS, BOT_SIGNATURES, cidr_blocks
    )


def assert_verdicts(spark, rules, field, cases):
    classified_df = with_verdicts(
        records(spark, *({field: value} for value in cases)), rules
    )
    assert {row[field]: row.verdict for row in classified_df.collect()} == cases


def collect_matched_ids(spark, matcher, patterns, texts):
    return [
        set(ids or ()) - {None}
        for ids in evaluate(spark, lambda text: matcher(text, patterns), texts)
    ]


def test_path_rules_precede_extension_rules_and_each_matches_its_own_uri_part(
    spark, rules
):
    allowed = [
        "/",
        "/search?q=a+b",
        "/items//42",
        "/data.json",
        "/logo.PNG",
        "/view?f=a.png",
        "///a.js",
        "/ignored",
    ]
    by_path = ["/ignored/path/a.png", "//ignored/pathway?x=1"]
    by_extension = ["/app.js?v=3", "/places/mexico", "/a.css;v=1", "/a b.png"]
    cases = (
        dict.fromkeys(allowed, "kept")
        | dict.fromkeys(by_path, "path")
        | dict.fromkeys(by_extension, "extension")
    )
    assert_verdicts(
        spark,
        rules,
        "request_uri",
        cases | {"http://[x/ignored.png": "error", None: "error"},
    )


def test_default_signatures_match_bots_but_not_similar_agents(spark, rules):
    firefox = "Mozilla/5.0 (X11; Linux x86_64; rv:124.0) Gecko/20100101 Firefox/124.0"
    allowed = [
        None,
        "",
        firefox,
        "curl/8.5.0",
        "googlebot",
        "HTC_Butterfly/1.0",
        "DaumApps/6.0",
        "Google Earth",
    ]
    bots = [
        "Mozilla/5.0 (compatible; Googlebot/2.1)",
        "GPTBot/1.0",
        "Google",
        "Mozilla/5.0 Butterfly/1.0",
        "Daum/4.1",
    ]
    assert rules.invalid == ()
    assert_verdicts(
        spark,
        rules,
        "http_user_agent",
        dict.fromkeys(allowed, "kept") | dict.fromkeys(bots, "bot"),
    )


def test_network_rules_apply_to_client_ip_and_overlaps_count_once(spark, rules):
    allowed = [
        "",
        "203.0.113.5, 10.0.0.1",
        "::ffff:10.1.2.3",
        "198.51.100.4",
        "9.255.255.255",
    ]
    excluded = [
        "10.1.2.3",
        "192.0.2.7",
        "198.51.100.0",
        "198.51.100.3",
        "2001:DB8:BAD::9",
    ]
    cases = (
        dict.fromkeys(allowed, "kept")
        | dict.fromkeys(excluded, "address")
        | {"fe80::1%0": "error", None: "error"}
    )
    assert_verdicts(spark, rules, "http_x_forwarded_for", cases)


def test_field_is_required_only_if_line_reaches_the_step_that_uses_it(spark, rules):
    cases = {
        make_log_line("http_x_forwarded_for", http_user_agent="Googlebot"): "bot",
        make_log_line("geoip_country_code", http_x_forwarded_for="10.0.0.1"): "address",
        make_log_line("geoip_country_code"): "error",
        make_log_line("remote_addr"): "error",
        make_log_line(remote_addr=None): "kept",
        make_log_line(remote_addr=None, http_x_forwarded_for=""): "error",
        make_log_line("http_accept"): "kept",
        make_log_line(http_accept=None): "error",
        make_log_line("request_uri", http_user_agent="Googlebot"): "bot",
        make_log_line(request_uri=None, http_user_agent="Googlebot"): "error",
        "": "malformed",
    }
    classified_rows = classify_lines(lines(spark, *cases), rules, "1").collect()
    assert {row.line: row.verdict for row in classified_rows} == cases
    assert all(
        (row.reason is not None) == (row.verdict in ("error", "malformed"))
        for row in classified_rows
    )


def test_kept_line_maps_to_eighteen_field_hit(spark, rules):
    lines_df = lines(
        spark, make_log_line(), make_log_line("scheme", "http_accept", "status")
    )
    complete_row, sparse_row = collect_dicts(classify_lines(lines_df, rules, "7"))
    assert complete_row["hit"] == {
        "url": "https://www.example.org/items/42",
        "urlref": "https://ref.example/",
        "ua": "curl/8.5.0",
        "dimension1": "application/ld%2bjson",
        "dimension2": "200",
        "cdt": "2024-03-01T00:30:00+01:00",
        "cip": "203.0.113.5",
        "country": "ch",
        "city": "Bern",
        "lat": "46.9480",
        "long": "7.4474",
        "pf_srv": "0.120",
        "bw_bytes": "5120",
        "apiv": "1",
        "rec": "1",
        "idsite": "7",
        "queuedtracking": "0",
        "dp": "1",
    }
    differences = {
        "url": "None://www.example.org/items/42",
        "dimension1": "",
        "dimension2": None,
    }
    assert sparse_row["hit"] == complete_row["hit"] | differences


def test_without_valid_rules_nothing_is_dropped_and_addresses_are_not_validated(spark):
    requests_df = records(
        spark,
        {"request_uri": "/a.js", "http_x_forwarded_for": "", "remote_addr": "unix:"},
    )
    no_valid_rules = RuleSet.from_lists(bots=["("], addresses=["10.0.0.0/33"])
    assert with_verdicts(requests_df, no_valid_rules).first().verdict == "kept"
    assert with_network_outcome(requests_df, no_valid_rules).first().outcome == "passed"


def test_invalid_rules_are_reported(spark, caplog):
    invalid_cidrs = ["10.0.0.0/255.0.0.0", "fe80::1%0", " 10.0.0.1", "10.0.0.0/"]
    rules = RuleSet.from_lists(
        bots=["ok", "a(", "(a)(?(2)b)"], addresses=["10.0.0.1/8", *invalid_cidrs]
    )
    assert [rule.pattern for rule in rules.invalid] == [
        "a(",
        "(a)(?(2)b)",
        *invalid_cidrs,
    ]
    assert "invalid bot rule 2" in caplog.text


def test_oversized_rule_table_is_rejected_not_truncated(spark):
    rules_df = spark.createDataFrame(
        [(n, "extension", "js") for n in range(3)], SCHEMAS["exclusion_rules"]
    )
    limits = {CONFIGURATION_ROWS.setting: "2", INLINE_ADDRESS_RULES.setting: "2"}
    with spark_settings(spark, limits), pytest.raises(ValueError, match="more than 2"):
        RuleSet.from_table(rules_df)


@pytest.mark.parametrize(
    ("pattern", "words"),
    [
        (r"ZorpBot/[\d.]+", ["ZorpBot/"]),
        (r"a\.example|Feed(?:er|s)+x", ["a.example", "Feed"]),
        (r"colou?r", ["colo"]),
        (r"\x41bc{0,2}", ["b"]),
        (r"[|(]ab", ["ab"]),
        (r"(?i)bot", []),
        (r"\p{Lu}or\Q+p\E?", ["or+"]),
        (r"bot|\d+", []),
    ],
)
def test_extract_required_literals(pattern, words):
    assert extract_required_literals(pattern) == words


def python_accepts(pattern):
    try:
        return bool(re.compile(pattern))
    except re.error:
        return False


REGEX_PIECES = (" ", *r"a ab b ü | ? * . .* .+ ^ $ \Z \d \. \b { {,2} [a&&b]".split())
REGEX_GROUPS = (
    "(a|b)",
    "(?P<x_1>a)",
    "(?P=x_1)",
    r"\1",
    "(?!b)",
    "(?<!a)",
    "(?i)",
    "(?i:a)",
    "[[a]",
    "[^]a]",
)
REGEX_ESCAPES = (r"\x61", r"\141", r"\U00000061", r"\0", r"\v")


@given(
    batch_strategy(text_strategy(*REGEX_PIECES, *REGEX_GROUPS, *REGEX_ESCAPES), 60),
    batch_strategy(
        text_strategy(
            "a", "ab", "b", "A", "ü", " ", ".", "1", "٣", "\n", "\r", "{", "&", "["
        ),
        100,
    ),
)
def test_signatures_match_like_python_regular_expressions(spark, signatures, agents):
    patterns = RuleSet.from_lists(bots=filter(python_accepts, signatures)).patterns(
        "bot"
    )
    assert len(patterns) == sum(map(python_accepts, signatures))
    expected = [
        {rule_id for rule_id, regex in patterns if agent and re.search(regex, agent)}
        for agent in agents
    ]
    assert collect_matched_ids(spark, matching_signatures, patterns, agents) == expected


@given(
    batch_strategy(
        text_strategy(
            *r"* ? a / . [ ] [a-c] [!a] [c-a] [a[:alpha:] ^ - \ ( && {1}".split()
        ),
        40,
    ),
    batch_strategy(
        text_strategy(
            "a", "b", "A", "/", ".", "[", "]", "^", "-", "\\", "(", "&", "\n", "🦊"
        )
    ),
)
def test_globs_match_like_fnmatch(spark, globs, uris):
    patterns = RuleSet.from_lists(paths=globs).patterns("path")
    expected = [
        {rule_id for rule_id, glob in patterns if fnmatch.fnmatchcase(uri, glob)}
        for uri in uris
    ]
    assert collect_matched_ids(spark, matching_globs, patterns, uris) == expected
    assert collect_matched_ids(spark, matching_globs, patterns[:20], uris) == [
        ids & {*range(21)} for ids in expected
    ]
    uris_with_globs = [
        (uri, [globs[n % 40], uri[: n % 6] + globs[n % 37], None])
        for n, uri in enumerate(uris * 5)
    ]
    input_df = spark.createDataFrame(
        [*uris_with_globs, ("", None)], "uri string, globs array<string>"
    )
    result_df = input_df.withColumn("globs", parse_globs("globs")).select(
        matches_any_glob(F.col("uri"), F.col("globs"))
    )
    expected_matches = [
        any(fnmatch.fnmatchcase(uri, glob) for glob in row_globs[:-1])
        for uri, row_globs in uris_with_globs
    ]
    assert [row[0] for row in result_df.collect()] == [*expected_matches, False]


@settings(max_examples=4)
@given(
    batch_strategy(text_strategy("a", "b", ".", "é", "🦊"), 60),
    batch_strategy(text_strategy("a", "b", "B", ".", "é", "©", "🦊")),
)
def test_suffixes_match_like_endswith(spark, suffixes, paths):
    patterns = RuleSet.from_lists(extensions=suffixes).patterns("extension")
    expected = [
        {rule_id for rule_id, suffix in patterns if path.endswith(suffix)}
        for path in paths
    ]
    assert collect_matched_ids(spark, matching_suffixes, patterns, [*paths, None]) == [
        *expected,
        set(),
    ]


@pytest.mark.parametrize(
    ("matcher", "pattern"),
    [(matching_globs, "/section/{}/*"), (matching_suffixes, "/{}/x")],
)
def test_expression_tree_does_not_grow_with_rule_count(spark, matcher, pattern):
    few_patterns, many_patterns = (
        tuple((n, pattern.format(n)) for n in range(count)) for count in (30, 30_000)
    )
    assert collect_matched_ids(
        spark, matcher, many_patterns, ["/section/29999/x", "/section/30000/x"]
    ) == [{29_999}, set()]

    def get_plan_node_classes(patterns):
        matched_df = spark.range(1).select(
            matcher(F.col("id").cast("string"), patterns).alias("ids")
        )
        return re.findall(
            r'"class":"([\w.]+)"',
            matched_df._jdf.queryExecution().optimizedPlan().toJSON(),
        )

    assert get_plan_node_classes(many_patterns) == get_plan_node_classes(few_patterns)


def test_signature_matches_at_end_of_very_long_user_agent(spark):
    patterns = RuleSet.from_lists(bots=[".*Zorp", "Zo", "orpBot$"]).patterns("bot")
    agents = ["x" * 200_000 + "ZorpBot", "x" * 200_000]
    assert collect_matched_ids(spark, matching_signatures, patterns, agents) == [
        {1, 2, 3},
        set(),
    ]


def test_perl_style_signatures_are_supported(spark):
    signatures = [
        *(
            r"\p{Lu}orpBot",
            r"(?<n>Zorp)Bot",
            r"ZorpBot\z",
            r"\QZorpBot\E",
            r"Zorp(?i)bot",
            r"Zorp\h?Bot",
        ),
        *(
            r"(?<!cu|power )Bot",
            r"[[:upper:]]orpBot",
            r"Z(?<o>o)rpB\k<o>t",
            r"\x{5A}orp[[:^digit:]]",
        ),
        r"(Z)?(?(1)orpB|x)",
    ]
    rules = RuleSet.from_lists(bots=signatures)
    matched_ids = collect_matched_ids(
        spark,
        matching_signatures,
        rules.patterns("bot"),
        ["ZorpBot", "zorp cuBot power Bot", None],
    )
    assert (rules.invalid, matched_ids) == (
        (),
        [{*range(1, len(signatures) + 1)}, set(), set()],
    )


def test_repeated_group_matches_very_long_user_agent_without_truncation(spark):
    rules = RuleSet.from_lists(bots=[r"Zorp(?:\w|\s)+Bot", r"^(?:ab|c){2,}$", "Quill"])
    cases = {
        "Zorp" + "x " * 100_000 + "Bot": "bot",
        "Zorp" + "x " * 100_000: "kept",
        "abc" * 70_000: "bot",
    }
    assert_verdicts(
        spark,
        rules,
        "http_user_agent",
        cases | {"Quill": "bot", "": "kept", None: "kept"},
    )


@pytest.mark.parametrize("inline_rules", ["20000", "1"])
@settings(max_examples=3)
@given(batch_strategy(st.tuples(st.ip_addresses(), st.integers(0, 128)), 100))
def test_finds_all_cidr_blocks_containing_address_regardless_of_rule_count(
    spark, inline_rules, cidrs
):
    rows = [
        (n, "address", f"{address}/{prefix_len}")
        for n, (address, prefix_len) in enumerate(cidrs)
    ]
    with spark_settings(
        spark,
        {INLINE_ADDRESS_RULES.setting: inline_rules, CONFIGURATION_ROWS.setting: "1"},
    ):
        networks = RuleSet.from_table(
            spark.createDataFrame(rows, SCHEMAS["exclusion_rules"])
        ).networks
    valid_cidrs = [
        (n, cidr) for n, cidr in enumerate(cidrs) if cidr[1] <= cidr[0].max_prefixlen
    ]
    blocks = {n: ipaddress.ip_network(cidr, strict=False) for n, cidr in valid_cidrs}
    clients = [address for address, _ in cidrs] + [
        block[index] for block in blocks.values() for index in (0, -1)
    ]
    clients += [address - 1 for address in clients if int(address)]
    clients_df = spark.createDataFrame(
        [(str(address),) for address in clients], "text string"
    )
    results = with_network_rules(
        clients_df.withColumn("address", to_address_key(clients_df["text"])), networks
    ).collect()
    assert len(results) == len(clients)
    for row in results:
        client = ipaddress.ip_address(row.text)
        assert sorted(row.network_rules) == [
            n for n, block in blocks.items() if client in block
        ]
