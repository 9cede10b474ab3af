"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from hitmill.operators.filters import exclude_bots
from hitmill.operators.hits import classify_lines, select_kept_hits
from hitmill.plans.crawlers import distinct_agents
from hitmill.plans.hit_upkeep import deduplicate_resent_hits
from hitmill.plans.importing import build_bulk_requests
from hitmill.plans.sites import prepare_site_imports
from hitmill.queries import reports
from hitmill.queries.imports import load_import_settings
from hitmill.sources import log_files
from hitmill.sources.tables import SCHEMAS, read_archive, read_rules, read_table
from hitmill.streaming.dedupe import RequestDeduplicator
from tests.support import get_explain_output, spark_settings


def test_filter_chain_parses_and_matches_once_without_shuffle_or_python_udf(
    spark, sample_dir
):
    lines = read_table(spark, sample_dir(0.001), "log_lines")
    rules = read_rules(spark, sample_dir(0.001))
    plan = get_explain_output(
        select_kept_hits(classify_lines(lines, rules, "1")), "formatted"
    )
    assert (plan.count("from_json("), plan.count("regexp_extract_all(")) == (1, 1)
    assert not re.search(r"\bExchange|Python|NestedLoop", plan)


def test_filter_chain_codegen_stays_below_jit_method_size_limit(spark, sample_dir):
    lines = read_table(spark, sample_dir(0.001), "log_lines")
    rules = read_rules(spark, sample_dir(0.001))
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            get_explain_output(classify_lines(lines, rules, "1"), "codegen"),
        )
    assert method_sizes and max(map(int, method_sizes)) < 8000


def test_filter_allows_column_pruning_and_predicate_pushdown(spark, sample_dir):
    requests = read_table(spark, sample_dir(0.001), "access_log")
    rules = read_rules(spark, sample_dir(0.001))
    plan = get_explain_output(
        exclude_bots(requests, rules)
        .filter(F.col("record_id") > 5)
        .select("record_id"),
        "formatted",
    )
    assert "ReadSchema: struct<record_id:bigint,http_user_agent:string>" in plan
    assert "GreaterThan(record_id,5)" in plan


def test_signatures_are_matched_after_agents_are_deduplicated(spark, sample_dir):
    requests = read_table(spark, sample_dir(0.001), "access_log")
    rules = read_rules(spark, sample_dir(0.001))
    plan = get_explain_output(distinct_agents(requests, rules).filter("listed"))
    assert plan.rindex("regexp_extract_all(") < plan.index("Aggregate")


def test_batching_shuffles_hits_twice_and_never_partitions_by_file_alone(
    spark, odd_dir, large_scale_plans
):
    plan = get_explain_output(
        build_bulk_requests(
            read_archive(spark, odd_dir), load_import_settings(spark, odd_dir)
        ),
        "formatted",
    )
    shuffle_keys = re.findall(
        r"Exchange\nInput.*(?:url|buf)#.*\nArguments: hashpartitioning\((.*?), \d+\)",
        plan,
    )
    assert [re.sub(r"#\w+", "", keys) for keys in shuffle_keys] == [
        "file_id, stretch",
        "file_id, batch_no",
    ]


def test_top_pages_applies_window_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_explain_output(reports.top_pages(spark, odd_dir)),
    )


def test_site_import_plan_is_independent_of_site_count(spark, odd_dir, tmp_path):
    def get_normalized_plan(site_count):
        rows = [
            (
                n,
                5,
                n % 2 == 0,
                [f"/{n}/*"],
                [f"x{n}"],
                [f"10.{n % 256}.0.0/16", "10.0.0.1"],
            )
            for n in range(site_count)
        ]
        sites = spark.createDataFrame(rows, SCHEMAS["site_settings"])
        materialize_patch = mock.patch.object(
            log_files, "materialize", side_effect=InterruptedError
        )
        with materialize_patch as materialize_mock, pytest.raises(InterruptedError):
            prepare_site_imports(
                read_archive(spark, odd_dir),
                sites,
                read_rules(spark, odd_dir),
                str(tmp_path),
            )
        return re.sub(
            r"\d+|Location: .*",
            "",
            get_explain_output(materialize_mock.call_args.args[0]),
        )

    # Avoid truncating long plan lines, since the cutoff would depend on the number of digits in their IDs.
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        assert get_normalized_plan(1000) == get_normalized_plan(8)


def test_deduplicating_few_resent_hits_does_not_sort_or_shuffle_the_table(
    spark, odd_dir
):
    plan = get_explain_output(
        deduplicate_resent_hits(read_table(spark, odd_dir, "tracked_hits"))
    )
    assert not re.search(r"Sort|\bExchange", plan)


def test_deduplicator_filters_before_shuffle_and_passes_only_keys_to_python(
    spark, odd_dir, tmp_path
):
    plan = get_explain_output(
        RequestDeduplicator(spark, str(tmp_path)).transform(
            read_table(spark, odd_dir, "access_log")
        )
    )
    assert re.search(r"(?s)Exchange.*ArrowEvalPython \[is_first\(key#\d+\)", plan)
    assert "MapInArrow" not in plan
