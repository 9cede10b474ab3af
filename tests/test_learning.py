"""Tests for model quality on held-out data and for model output on traffic with known ground truth."""

import datetime
import fnmatch
import json
import re

import pytest
from pyspark.sql import functions as F

from hitmill.functions.values import epoch_seconds
from hitmill.learning.agents import cross_validate_agents, score_agents
from hitmill.learning.clients import score_client_anomalies
from hitmill.learning.forecast import forecast_hourly_hits
from hitmill.learning.signatures import suggest_signatures
from hitmill.learning.templates import infer_url_templates
from hitmill.learning.visitors import (
    SEGMENT_FEATURES,
    train_automation_classifier,
    score_visitors,
)
from hitmill.operators.filters import exclude_paths
from hitmill.plans.load import hourly_hits
from hitmill.queries import models
from hitmill.rules import RuleSet
from hitmill.sources.tables import (
    SCHEMAS,
    read_hits,
    read_requests,
    read_rules,
    read_table,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    query_shared_sql,
    records,
    run_sql,
)

START = datetime.datetime(2024, 2, 26, tzinfo=datetime.UTC)


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_reported_auc(model_dir):
    return json.loads((model_dir / "report.json").read_text())["area_under_roc"]


def test_agent_model_classifies_held_out_bots_and_can_be_loaded(
    spark, sample_dir, tmp_path
):
    data_dir = sample_dir(0.01)
    requests = read_requests(spark, data_dir)
    rules = read_rules(spark, data_dir)
    agents = cross_validate_agents(requests, rules, str(tmp_path)).toPandas()
    assert set(agents.fold) == {0, 1, 2}
    assert (
        0.9
        <= area_under_roc(agents.score, agents.listed)
        == pytest.approx(read_reported_auc(tmp_path), abs=0.01)
    )
    # Both user agents are synthetic.
    unseen = [
        "NovelBot/9.9 (+https://novel.example/robot)",
        "Navira/5.0 (Droska 14) Vexlund/62.0 Sizizol/130.0.1",
    ]
    bot, browser = score_agents(
        spark.createDataFrame(zip(unseen), "http_user_agent string"), str(tmp_path)
    ).collect()
    assert bot.score > 0.5 > browser.score


def test_agent_scores_are_neutral_with_single_class_labels(spark, odd_dir, tmp_path):
    scored = cross_validate_agents(
        read_requests(spark, odd_dir), RuleSet(), str(tmp_path)
    )
    assert {row.score for row in scored.collect()} == {0.5}
    assert (
        score_agents(scored.select("http_user_agent"), str(tmp_path)).first().score
        == 0.5
    )


def test_visitor_model_detects_held_out_automation_and_can_be_loaded(
    spark, sample_dir, tmp_path
):
    hits = read_hits(spark, sample_dir(0.01))
    labels = read_table(spark, sample_dir(0.01), "visitor_labels")
    scored = train_automation_classifier(hits, labels, str(tmp_path))
    held_out = scored.where("role = 'test'").toPandas()
    assert (
        0.9
        <= area_under_roc(held_out.score, held_out.label)
        == pytest.approx(read_reported_auc(tmp_path), abs=0.01)
    )
    assert_same_rows(
        collect_dicts(score_visitors(hits, str(tmp_path))),
        collect_dicts(scored.select("cip", "ua", "score")),
    )


def test_conflicting_labels_are_treated_as_unlabelled(spark, odd_dir):
    expected_sql = """
        SELECT h.cip, h.ua, if(count(DISTINCT automated) = 1, max(automated), NULL) AS label,
            CASE WHEN label IS NULL THEN 'unlabelled' WHEN max(holdout) THEN 'test' ELSE 'train' END AS role
        FROM tracked_hits h LEFT JOIN visitor_labels l ON h.cip = l.cip AND h.ua IS NOT DISTINCT FROM l.ua
        GROUP BY h.cip, h.ua"""
    scored = models.learn_automated_visitors(spark, odd_dir).where(
        F.col("score").between(0, 1)
    )
    assert_same_rows(
        collect_dicts(scored.drop("score")), run_sql(odd_dir, expected_sql)
    )


def test_visitor_clusters_are_compact_and_features_match_sql(spark, data_dir):
    segmented = models.cluster_visitors(spark, data_dir)
    features_sql = """cip, ua, log10(count(*)) AS log_hits,
        count(*) FILTER (urlref NOT IN ('', '-')) / count(*) AS referred_share,
        count(*) FILTER (status_code >= 400) / count(*) AS error_share, count(DISTINCT page) / count(*) AS page_share"""
    expected = query_shared_sql(
        data_dir, "typed_hits", features_sql, "true GROUP BY ALL"
    )
    assert_same_rows(collect_dicts(segmented.drop("segment")), expected)
    visitors = segmented.toPandas()
    points = visitors[list(SEGMENT_FEATURES)]
    by_segment = points.groupby(visitors.segment)
    assigned_sq_dist = ((points - by_segment.transform("mean")) ** 2).sum(axis=1)
    nearest_sq_dist = (
        ((points.to_numpy()[:, None] - by_segment.mean().to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert assigned_sq_dist.sum() <= 0.5 * ((points - points.mean()) ** 2).sum().sum()
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.95


def test_forecast_beats_mean_baseline_and_preserves_volume_without_data_leakage(
    spark, sample_dir
):
    hits = read_hits(spark, sample_dir(0.1))
    forecast = models.forecast_hourly_hits(spark, sample_dir(0.1))
    past_hits = hits.where(epoch_seconds(F.col("cdt")) < START.timestamp())
    assert_same_rows(
        collect_dicts(forecast.drop("actual")),
        collect_dicts(forecast_hourly_hits(past_hits, START).drop("actual")),
    )
    history = hourly_hits(past_hits).toPandas()
    forecast = forecast.toPandas()
    means = history.groupby("idsite").hits.sum() / (
        (START.timestamp() - history.hour.min()) / 3600
    )
    assert len(forecast) == 168 * len(means)
    assert (forecast.actual - forecast.forecast).abs().sum() < 0.9 * (
        forecast.actual - forecast.idsite.map(means)
    ).abs().sum()
    assert forecast.forecast.sum() == pytest.approx(forecast.actual.sum(), rel=0.1)


def test_forecast_handles_short_sparse_history(spark, odd_dir):
    start = datetime.datetime(2024, 2, 5, tzinfo=datetime.UTC)
    forecasts = [
        row.forecast
        for row in models.forecast_hourly_hits(spark, odd_dir, start).collect()
    ]
    assert forecasts and all(0 <= forecast < 1000 for forecast in forecasts)


def test_probing_client_has_highest_anomaly_score(spark):
    normal_requests = [
        {"http_x_forwarded_for": f"203.0.113.{n}", "request_uri": uri}
        for n in range(40)
        for uri in ("/", "/a.js", f"/records/{n}", "/b.js")[: 2 + n % 3]
    ]
    probes = [
        {
            "http_x_forwarded_for": "192.0.2.1",
            "request_uri": f"/.secret{n}",
            "status": "404",
        }
        for n in range(9)
    ]
    scored = score_client_anomalies(
        records(spark, *normal_requests, *probes), RuleSet.from_lists(extensions=["js"])
    )
    first, second, *_ = scored.orderBy(F.desc("score")).collect()
    assert (first.client_ip, first.excluded_share) == ("192.0.2.1", 0)
    assert first.score > 3 * second.score


def test_suggested_signature_matches_agent_family_but_not_browsers(spark):
    # All user agents and labels are synthetic.
    agent_family = [
        f"{name}-http/{version}.0" for name in ("zorp", "quill") for version in range(6)
    ]
    scripts = [
        {"http_user_agent": agent, "http_referer": "-"} for agent in agent_family
    ]
    browsers = [{"http_user_agent": f"Navira/5.0 Vexlund/{n}"} for n in (1, 1, 1, 2)]
    spoofed = [{"http_user_agent": "Navira/5.0 Vexlund/3", "http_referer": ""}] * 20
    known_bots = [{"http_user_agent": "KnownBot/1", "http_referer": ""}] * 20
    labels = spark.createDataFrame(
        [("192.0.2.1", "Harvester 2", True, False)] * 10, SCHEMAS["visitor_labels"]
    )
    requests = records(
        spark, *scripts, *browsers, *spoofed, *known_bots, {"http_user_agent": None}
    )
    suggested = (
        suggest_signatures(requests, labels, RuleSet.from_lists(bots=["KnownBot"]))
        .orderBy("agents")
        .collect()
    )
    assert [(row.pattern, row.agents) for row in suggested] == [
        (r"^Harvester\b", 1),
        (r"[a-z]-http\b", 12),
    ]


def test_suggested_signatures_do_not_match_agents_that_load_assets(spark, sample_dir):
    suggested = models.suggest_bot_signatures(spark, sample_dir(0.01)).collect()
    browser_filter = """bot_rule IS NULL AND agent <> ''
        GROUP BY agent HAVING count(extension_rule) > greatest(1, count(*) / 2)"""
    browsers = query_shared_sql(
        sample_dir(0.01), "judged_requests", "http_user_agent AS agent", browser_filter
    )
    assert suggested and browsers
    for row in suggested:
        assert re.search(row.pattern, row.example)
        assert not any(re.search(row.pattern, browser["agent"]) for browser in browsers)


def test_url_templates_replace_variable_segments_with_placeholders(spark):
    uris = [
        f"/records/{n}{suffix}" for n in range(20) for suffix in ("", "/notes?x=1")
    ] + ["/", "/about", "/a[1]*", None]
    uris += [f"/places/town{letter}" for letter in "abcdefghij"] + [
        f"/img/{letter}.png" for letter in "abcdefghij"
    ]
    templates = infer_url_templates(
        records(spark, *({"request_uri": uri} for uri in uris))
    ).collect()
    assert {row.template: row.paths for row in templates} == {
        "/": 1,
        "/about": 1,
        "/a[1]*": 1,
        "/records/{id}": 20,
        "/records/{id}/notes": 20,
        "/places/{name}": 10,
        "/img/{name}.png": 10,
    }


@pytest.mark.usefixtures("large_scale_plans")
def test_url_templates_cover_all_paths_and_globs_match_examples(spark, data_dir):
    templates = models.learn_url_templates(spark, data_dir).collect()
    (expected,) = query_shared_sql(
        data_dir,
        "located_requests",
        "count(*) AS n",
        "path LIKE '/%' AND http_host <> ''",
    )
    assert sum(row.requests for row in templates) == expected["n"]
    assert all(fnmatch.fnmatchcase(row.example, row.globs[0]) for row in templates)


def test_no_signature_is_suggested_for_script_spoofing_one_of_many_rare_browsers(spark):
    # All user agents are synthetic.
    browsers = [
        {"http_user_agent": f"Mozilla/5.0 Firefox/{n}.0", "request_uri": "/a.js"}
        for n in range(200)
    ]
    spoofed = [
        {"http_user_agent": "Mozilla/5.0 Firefox/999.0", "http_referer": "-"}
    ] * 500
    labels = spark.createDataFrame([], SCHEMAS["visitor_labels"])
    requests = records(spark, *browsers, *spoofed)
    rules = RuleSet.from_lists(extensions=["js"])
    assert suggest_signatures(requests, labels, rules).isEmpty()


def test_template_globs_exclude_their_requests_and_report_extra_matches(spark):
    uris = [
        "/search",
        "/search?q=a",
        "/search;x",
        "/searches",
        "/about",
        "/7",
        "/8?x=1",
    ]
    uris += [f"/records/{n}{suffix}" for n in range(3) for suffix in ("", "/notes?x=1")]
    requests = records(spark, *({"request_uri": uri} for uri in uris))
    templates = infer_url_templates(requests).collect()
    assert {
        row.template: (row.globs, row.other_requests, row.safe) for row in templates
    } == {
        "/search": (["/search", "/search[?#;]*"], 0, True),
        "/searches": (["/searches", "/searches[?#;]*"], 0, True),
        "/about": (["/about", "/about[?#;]*"], 0, True),
        "/{id}": (["/[0-9]*"], 0, False),
        "/records/{id}": (["/records/[0-9]*"], 3, False),
        "/records/{id}/notes": (
            ["/records/[0-9]*/notes", "/records/[0-9]*/notes[?#;]*"],
            0,
            True,
        ),
    }
    for row in templates:
        dropped_count = (
            len(uris)
            - exclude_paths(requests, RuleSet.from_lists(paths=row.globs)).count()
        )
        assert (row.dropped_requests, dropped_count) == (
            row.requests,
            row.requests + row.other_requests,
        )


def test_forecast_uses_old_history_and_recurring_peaks_but_ignores_outliers(spark):
    def make_row(site, weeks_back, hour, count):
        return (
            site,
            f"{START + datetime.timedelta(weeks=-weeks_back, hours=hour):%Y-%m-%dT%H:%M:%SZ}",
            count,
        )

    rows = [make_row("old", 20, hour, 30) for hour in range(168)] + [
        make_row("peak", week, 40, 1000) for week in range(1, 21)
    ]
    rows += [
        make_row("burst", week, hour, 5) for week in range(1, 21) for hour in range(168)
    ] + [make_row("burst", 1, 40, 9000)]
    hits = spark.createDataFrame(rows, "idsite string, cdt string, n int").selectExpr(
        "*", "explode(sequence(1, n))"
    )
    forecast = (
        forecast_hourly_hits(hits, START)
        .toPandas()
        .pivot(index="hour_start", columns="idsite", values="forecast")
    )
    assert forecast["old"].min() > 0
    assert (
        forecast["peak"].iloc[40] == pytest.approx(1000, rel=0.02)
        and forecast["peak"].sum() < 1100
    )
    assert forecast["burst"].between(3, 8).all()
