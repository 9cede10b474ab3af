"""Edge-case tests for reports, using small synthetic inputs and hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from hitmill.queries import audits, filtering, reports, streams, upkeep
from tests.odd_warehouse import write_warehouse
from tests.support import SAMPLE_REQUEST, collect_dicts, make_log_line

MONDAY = datetime(2024, 1, 8, tzinfo=UTC)
HOUR, DAY, WEEK = 3600, 86_400, 604_800


def timestamp_at(seconds):
    return MONDAY + timedelta(seconds=seconds)


def make_hit(seconds, path="/", visitor="a", **fields):
    return {
        "idsite": "1",
        "cdt": timestamp_at(seconds).isoformat(),
        "url": f"https://example.org{path}",
        "cip": visitor,
    } | fields


def request(seconds=0, **fields):
    return (
        SAMPLE_REQUEST
        | {
            "time_iso8601": timestamp_at(seconds).isoformat(),
            "received_at": timestamp_at(seconds),
        }
        | fields
    )


def numbered(id_column, rows):
    return [{id_column: row_id} | row for row_id, row in enumerate(rows)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        return sorted(
            (
                tuple(row.values())
                for row in collect_dicts(
                    query(spark, write_warehouse(tmp_path, tables))
                )
            ),
            key=str,
        )

    return run_query


def test_funnel_requires_ordered_steps_within_one_visit(run):
    steps_by_visitor = {
        "whole, with the longest pause": [
            (0, "/search?q=a"),
            (1, "/x"),
            (1801, "/records/1"),
            (1801, "/download/1"),
        ],
        "download before the view": [
            (0, "/search"),
            (1, "/download/1"),
            (2, "/records/1"),
        ],
        "view in the next visit": [(0, "/search"), (1801, "/records/1")],
        "no exact search": [(0, "/search/"), (1, "/Search"), (2, "/records/1")],
        "begun the week before": [(-1, "/search"), (5, "/records/1")],
    }
    hits = [
        make_hit(*step, visitor)
        for visitor, steps in steps_by_visitor.items()
        for step in steps
    ]
    assert run(reports.download_funnel, tracked_hits=numbered("hit_id", hits)) == [
        ("1", date(2024, 1, 1), 1, 1, 1, 0),
        ("1", date(2024, 1, 8), 5, 3, 2, 1),
    ]


def test_download_is_attributed_to_last_external_referrer_within_one_week(run):
    hits = [
        make_hit(-5, urlref="https://first.test/"),
        make_hit(0, urlref="https://second.test/"),
        make_hit(9, urlref="https://example.org/own"),
        make_hit(WEEK, "/download/1"),
        make_hit(WEEK + 1, "/download/2"),
        make_hit(0, "/download/3", None),
        make_hit(0, "/download/4", None, urlref="https://itself.test/"),
    ]
    assert run(reports.download_attribution, tracked_hits=numbered("hit_id", hits)) == [
        (3, "1", 1, "second.test", WEEK),
        (4, "1", None, None, None),
        (5, "1", None, None, None),
        (6, "1", 6, "itself.test", 0),
    ]


def test_adjacent_requests_do_not_overlap_and_peak_may_fall_on_previous_day(run):
    intervals = [
        ("a", 10, "2.000"),
        ("a", 12, "2.000"),
        ("a", 11, "0.000"),
        (None, 0, "0.001"),
        (None, 1, "1.001"),
    ]
    requests = [
        request(end, http_host=host, request_time=duration)
        for host, end, duration in intervals
    ]
    assert run(
        reports.peak_concurrency, access_log=numbered("record_id", requests)
    ) == [
        ("a", MONDAY.date(), 2, 1, timestamp_at(8)),
        (None, MONDAY.date(), 2, 2, timestamp_at(-0.001)),
    ]


def test_anomaly_requires_both_ratio_and_difference_thresholds(run):
    baseline_and_latest_by_hour = {
        0: (5, 15),
        1: (4, 13),
        2: (6, 17),
        3: (15, 5),
        4: (17, 6),
        5: (10, 0),
        6: (1, 1),
    }
    hits = [
        make_hit(day * DAY + hour * HOUR)
        for hour, counts in baseline_and_latest_by_hour.items()
        for day in range(8)
        for _ in range(counts[day == 7])
    ]
    assert run(reports.traffic_anomalies, tracked_hits=numbered("hit_id", hits)) == [
        ("1", timestamp_at(WEEK), 15, 5, "spike"),
        ("1", timestamp_at(WEEK + 3 * HOUR), 5, 15, "drop"),
        ("1", timestamp_at(WEEK + 5 * HOUR), 0, 10, "drop"),
    ]


def test_outage_requires_two_consecutive_failures_and_may_be_ongoing(run):
    posts = [
        (0, 1, 500),
        (1, 1, 200),
        (2, 2, None),
        (3, 2, 204),
        (3, 3, 200),
        (4, 4, 503),
        (5, 5, 503),
    ]
    receipts = numbered(
        "receipt_id",
        [
            {"sent_at": timestamp_at(t), "batch_id": n, "http_status": code}
            for t, n, code in posts
        ],
    )
    assert run(upkeep.delivery_outages, delivery_receipts=receipts + receipts[:1]) == [
        (2, timestamp_at(2), timestamp_at(3), 2, 1, 1, timestamp_at(3)),
        (5, timestamp_at(4), timestamp_at(5), 2, 0, 2, None),
    ]


def test_blocked_hits_are_counted_only_for_sole_rejection_cause(run):
    valid_line = make_log_line()
    no_country_line = make_log_line("geoip_country_code")
    contents = [
        [valid_line, valid_line, "{", "{"],
        [valid_line, "{", no_country_line],
        [no_country_line],
        [valid_line],
    ]
    files = [
        {"file_id": n, "path": str(n), "arrived_at": MONDAY, "readable": n != 2}
        for n in range(len(contents))
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, content in enumerate(contents)
        for line_no, line in enumerate(content, 1)
    ]
    assert run(audits.rejection_causes, log_files=files, log_lines=lines) == [
        ("geoip_country_code is missing", 1, 1, 0, 0, 1, 3),
        ("not one JSON object", 3, 2, 1, 2, 0, 3),
    ]


def test_delay_bucket_upper_bound_is_inclusive(run):
    requests = [
        request(received_at=timestamp_at(delay), http_host="a")
        for delay in (-5, 60, 61, WEEK + 1)
    ]
    assert run(audits.shipping_delays, access_log=numbered("record_id", requests)) == [
        ("a", 60, 2, 60, 0.5),
        ("a", 600, 1, 61, 0.75),
        ("a", None, 1, WEEK + 1, 1.0),
    ]


def test_network_block_requires_twenty_requests_and_ninety_percent_bots(run):
    counts_by_address = {
        "192.0.2.1": (9, 1),
        "192.0.2.2": (9, 1),
        "203.0.113.1": (20, 0),
        "203.0.113.2": (0, 5),
    }
    counts_by_address |= {
        "198.51.100.1": (19, 0),
        "198.18.0.1": (17, 3),
        "10.0.0.1": (30, 0),
    }
    requests = [
        request(http_x_forwarded_for=address, http_user_agent=agent)
        for address, (bot_count, browser_count) in counts_by_address.items()
        for agent in ["Bot"] * bot_count + ["Browser"] * browser_count
    ]
    rules = numbered(
        "rule_id",
        [
            {"kind": "bot", "pattern": "Bot"},
            {"kind": "address", "pattern": "10.0.0.0/8"},
        ],
    )
    assert run(
        audits.suggest_network_blocks,
        access_log=numbered("record_id", requests),
        exclusion_rules=rules,
    ) == [
        ("192.0.2.0/24", 2, 20, 18, 2),
        ("203.0.113.1", 1, 20, 20, 0),
    ]


def test_bracketed_host_allows_userinfo_scope_id_and_any_port(run):
    path_by_host = {"u:p@[::1%eth0]:x": "/a", "@[::1]:": "/a"} | dict.fromkeys(
        ["[::1]x", "[1.2.3.4]", "u[@[::1]", "[::1%]"]
    )
    requests = numbered(
        "record_id", [request(request_uri=f"http://{host}/a") for host in path_by_host]
    )
    assert [row[-1] for row in run(filtering.request_urls, access_log=requests)] == [
        *path_by_host.values()
    ]


def test_extending_bot_signatures_preserves_existing_exclusions(run):
    agents = [None, "Browser", "Googlebot/2.1", "Zorp 1", "Zorp 1", "Zorp"]
    requests = [request(http_user_agent=agent) for agent in agents] + [
        request(request_uri="/a.js")
    ]
    rules = [
        {"kind": kind, "pattern": pattern}
        for kind, pattern in (("bot", "Zorp "), ("bot", "("), ("extension", "js"))
    ]
    tables = {
        "access_log": numbered("record_id", requests),
        "exclusion_rules": numbered("rule_id", rules),
    }
    assert run(audits.extend_bot_signatures, **tables) == [
        ("Browser", 1, 1, 1, 1),
        ("Googlebot/2.1", 1, 0, 1, 0),
        ("Zorp 1", 2, 2, 0, 0),
        ("Zorp", 1, 1, 1, 1),
        (None, 1, 1, 1, 1),
    ]


JOURNEY_HITS = [
    *(
        make_hit(seconds, path)
        for seconds, path in [
            (0, "/a"),
            (10, "/a?x"),
            (30, "/b"),
            (60, "/a"),
            (60, "/b"),
        ]
    ),
    *(make_hit(seconds, path) for seconds, path in [(1861, "/a"), (3661, "/c")]),
    make_hit(5, "/b", "another"),
]
A, B, C = (f"https://example.org/{page}" for page in "abc")


def test_page_transitions_exclude_reloads_and_do_not_span_visits(run):
    transitions = run(
        reports.page_transitions, tracked_hits=numbered("hit_id", JOURNEY_HITS)
    )
    assert transitions == [
        ("1", A, B, 2, 1, 2 / 3),
        ("1", A, C, 1, 1, 1 / 3),
        ("1", B, A, 1, 1, 1.0),
    ]


def test_last_hit_of_visit_is_exit_without_time_on_page(run):
    assert run(
        reports.entry_exit_pages, tracked_hits=numbered("hit_id", JOURNEY_HITS)
    ) == [
        ("1", A, 4, 2, 0, 0, (10 + 20 + 0 + 1800) / 4),
        ("1", B, 3, 1, 2, 1, 30.0),
        ("1", C, 1, 0, 1, 0, None),
    ]


def test_retention_cohort_is_week_of_first_hit_and_may_skip_weeks(run):
    offsets_by_visitor = {"a": [0, 5, 2 * WEEK], "b": [WEEK - 1], "c": [-1, 0]}
    hits = [
        make_hit(seconds, visitor=visitor)
        for visitor, offsets in offsets_by_visitor.items()
        for seconds in offsets
    ]
    assert run(reports.weekly_retention, tracked_hits=numbered("hit_id", hits)) == [
        ("1", date(2024, 1, 1), 0, 1, 1, 1.0),
        ("1", date(2024, 1, 1), 1, 1, 1, 1.0),
        ("1", date(2024, 1, 8), 0, 2, 2, 1.0),
        ("1", date(2024, 1, 8), 2, 1, 2, 0.5),
    ]


def test_broken_link_is_recovered_only_if_page_served_after_last_failure(run):
    responses = [
        (0, "404", f"{B}?x"),
        (5, "410", B),
        (9, "404", "-"),
        (9, "200", C),
        (20, "301", C),
        (20, "403", B),
    ]
    hits = [
        make_hit(seconds, "/a#top", dimension2=status, urlref=referrer)
        for seconds, status, referrer in responses
    ]
    assert run(reports.broken_links, tracked_hits=numbered("hit_id", hits)) == [
        ("1", A, B, 2, timestamp_at(0), timestamp_at(5), True),
        ("1", A, None, 1, timestamp_at(9), timestamp_at(9), False),
    ]


def test_asset_is_attributed_to_at_most_one_view_within_thirty_seconds(run):
    page_url = "https://www.example.org/a"
    views = [
        request(seconds, request_uri="/a?q", bytes_sent="1")
        for seconds in (-40, -10, -10)
    ]
    views += [request(request_uri="/a", time_iso8601="soon", bytes_sent="many")]
    asset_fields = {"request_uri": "/a.js", "http_referer": f"{page_url}?q"}
    assets = [
        request(seconds, **asset_fields, bytes_sent=size)
        for seconds, size in [(-10, "10"), (20, "20"), (21, "400")]
    ]
    assets += [request(**asset_fields, http_user_agent=None, bytes_sent="800")]
    rules = [{"rule_id": 1, "kind": "extension", "pattern": "js"}]
    weights = run(
        reports.page_weights,
        access_log=numbered("record_id", views + assets),
        exclusion_rules=rules,
    )
    assert weights == [(page_url, 4, 3, 2, 3, 30), (None, 0, 0, 2, 0, 1200)]


def test_client_software_ignores_products_in_user_agent_comments(run):
    agents = [
        "A/05.1( X11 (b) C/2; d)D/7x A/05 /3 E/x F/1/2) (G/4",
        ")H/1()",
        None,
        None,
    ]
    hits = numbered("hit_id", [make_hit(0, ua=agent) for agent in agents])
    assert run(reports.client_software, tracked_hits=hits) == [
        *(
            ("1", "X11", *software, 1, 1, 0.25)
            for software in [("A", "05"), ("D", "7"), ("F", "1")]
        ),
        ("1", None, ")H", "1", 1, 1, 0.25),
        ("1", None, None, None, 2, 1, 0.5),
    ]


def test_rule_change_applies_from_its_timestamp_and_last_change_wins_ties(run):
    rules = [{"rule_id": 7, "kind": "bot", "pattern": "curl"}]
    edits = [
        (10, 9, "path", "/items*"),
        (20, 9, "path", "*"),
        (20, 9, None, None),
        (20, 3, "bot", "curl"),
    ]
    edits += [
        (30, 3, None, None),
        (30, 7, "address", "10.0.0.0/8"),
        (40, 7, "address", "no block"),
    ]
    changes = [
        {
            "changed_at": timestamp_at(seconds),
            "rule_id": rule_id,
            "kind": kind,
            "pattern": pattern,
            "deleted": kind is None,
        }
        for seconds, rule_id, kind, pattern in edits
    ]
    requests = [
        request(seconds, remote_addr="?", http_x_forwarded_for="")
        for seconds in (9, 10, 19, 20, 39, 40)
    ]
    tables = {
        "access_log": numbered("record_id", requests),
        "rule_changes": numbered("change_id", changes),
    }
    assert run(streams.stream_rule_updates, exclusion_rules=rules, **tables) == [
        (0, "bot", 7, None),
        (1, "path", 9, timestamp_at(10)),
        (2, "path", 9, timestamp_at(10)),
        (3, "bot", 3, timestamp_at(20)),
        (4, "error", None, timestamp_at(30)),
        (5, "kept", None, timestamp_at(40)),
    ]
