"""Tests that sketches, samples and similarity estimates match exact results within their stated error bounds."""

import datetime
import math
from collections import Counter, defaultdict

import pytest

from hitmill.plans.hit_exports import sample_by_visitor
from hitmill.queries import estimates, upkeep
from hitmill.sources.tables import read_hits
from tests.support import query_shared_sql, read_stored_rows


def test_unique_visitors(spark, data_dir):
    hits = query_shared_sql(
        data_dir, "typed_hits", "idsite, day, week, cip, ua", where="day IS NOT NULL"
    )
    first_days = {
        hit["idsite"]: hit["day"]
        for hit in sorted(hits, key=lambda hit: hit["day"], reverse=True)
    }
    exact = defaultdict(list)
    for hit in hits:
        for grain, start in (
            ("day", hit["day"]),
            ("week", hit["week"]),
            ("all", first_days[hit["idsite"]]),
        ):
            exact[hit["idsite"], grain, start].append((hit["cip"], hit["ua"]))
    rows = estimates.approx_unique_visitors(spark, data_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*period, len(visitor_keys)) for period, visitor_keys in exact.items()
    )
    assert all(
        row.visitors == pytest.approx(len(set(exact[row[:3]])), rel=0.03, abs=1)
        for row in rows
    )


def test_server_time_quantiles(spark, data_dir):
    exact = defaultdict(list)
    for row in query_shared_sql(
        data_dir,
        "typed_requests",
        "http_host, day, ms",
        "day IS NOT NULL AND ms IS NOT NULL",
    ):
        exact[row["http_host"], row["day"]].append(row["ms"])
    rows = estimates.approx_server_time_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.requests for row in rows} == {
        key: len(times) for key, times in exact.items()
    }
    for row in rows:
        times = sorted(exact[row[:2]])
        for percentile in (50, 90, 99):
            min_rank = (percentile - 1) * len(times) // 100
            max_rank = math.ceil((percentile + 1) * len(times) / 100)
            assert row[f"p{percentile}_ms"] in times[max(min_rank - 1, 0) : max_rank]


@pytest.mark.parametrize("scale", [0.001, 0.1])
def test_heavy_hitters(spark, sample_dir, scale):
    columns = "client_ip AS client, http_user_agent AS agent, request_uri AS uri"
    requests = query_shared_sql(sample_dir(scale), "located_requests", columns)
    exact = Counter(
        item for request in requests for item in request.items() if item[1] is not None
    )
    reported = {
        row[:2]: row.requests
        for row in estimates.approx_heavy_hitters(spark, sample_dir(scale)).collect()
    }
    assert reported.keys() >= {
        item for item, count in exact.items() if count >= 0.005 * len(requests)
    }
    for item, estimate in reported.items():
        assert exact[item] >= 0.004 * len(requests)
        assert abs(estimate - exact[item]) <= 0.0005 * len(requests)


@pytest.mark.usefixtures("large_scale_plans")
@pytest.mark.parametrize("year", [2000, 2024])
def test_seen_requests(spark, data_dir, year):
    cutoff = datetime.datetime(year, 3, 18, tzinfo=datetime.UTC)
    rows_with_id = [
        row
        for row in read_stored_rows(data_dir, "access_log")
        if row["request_id"] not in (None, "", "-")
    ]
    seen_ids = {
        row["request_id"] for row in rows_with_id if row["received_at"] < cutoff
    }
    results = estimates.approx_seen_requests(spark, data_dir, cutoff).collect()
    new_record_ids = [
        row["record_id"] for row in rows_with_id if row["received_at"] >= cutoff
    ]
    assert sorted(row.record_id for row in results) == sorted(new_record_ids)
    assert all(row.maybe_seen for row in results if row.request_id in seen_ids)
    false_positives = {row.request_id for row in results if row.maybe_seen} - seen_ids
    assert len(false_positives) <= (0.01 * len(results) if seen_ids else 0)


def test_similar_agents(spark, data_dir):
    columns = "DISTINCT http_user_agent AS agent, bot_rule IS NOT NULL AS listed"
    agents = query_shared_sql(data_dir, "judged_requests", columns, "len(agent) >= 3")
    is_known_bot = {row["agent"]: row["listed"] for row in agents}
    lowercased = {agent: agent.encode().lower().decode() for agent in is_known_bot}
    trigrams = {
        agent: {text[n : n + 3] for n in range(len(text) - 2)}
        for agent, text in lowercased.items()
    }
    similar_pairs = {
        (agent, bot): similarity
        for agent in is_known_bot
        for bot in is_known_bot
        if is_known_bot[bot] and not is_known_bot[agent]
        if (
            similarity := len(trigrams[agent] & trigrams[bot])
            / len(trigrams[agent] | trigrams[bot])
        )
        >= 0.5
    }
    rows = estimates.approx_similar_agents(spark, data_dir).collect()
    assert sorted(row.agent for row in rows) == sorted(
        {agent for agent, _ in similar_pairs}
    )
    assert all(
        row.similarity == similar_pairs[row.agent, row.bot_agent] for row in rows
    )


def test_visitor_sample_deterministically_keeps_all_hits_for_ten_percent_of_visitors(
    spark, data_dir
):
    hits = read_stored_rows(data_dir, "tracked_hits")
    sample = upkeep.sample_visitors(spark, data_dir).collect()
    sampled_visitors = {(row.cip, row.ua) for row in sample}
    all_visitors = {(hit["cip"], hit["ua"]) for hit in hits}
    assert sorted(row.hit_id for row in sample) == sorted(
        h["hit_id"] for h in hits if (h["cip"], h["ua"]) in sampled_visitors
    )
    assert abs(len(sampled_visitors) - 0.1 * len(all_visitors)) <= 1.2 * math.sqrt(
        len(all_visitors)
    )
    subset_sample = sample_by_visitor(
        read_hits(spark, data_dir).filter("hit_id % 2 = 0").repartition(3)
    ).collect()
    assert {row.hit_id for row in subset_sample} == {
        row.hit_id for row in sample if row.hit_id % 2 == 0
    }
