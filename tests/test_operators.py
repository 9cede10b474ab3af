"""Tests that compare the skew-safe operators with naive, single-task reference implementations."""

import itertools
import random
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hitmill.operators import graphs, similarity
from hitmill.operators.bloom import probe_bloom_filter, write_bloom_filter
from hitmill.operators.line_keys import compute_hash_chains, key_by_hash_chain
from hitmill.operators.ordering import (
    OrderedGroups,
    lead_value,
    group_sum,
    last_non_null,
    lag_value,
    running_sum,
)
from hitmill.operators.periods import join_periods
from hitmill.operators.similarity import find_similar_matches
from hitmill.operators.skew import HotKeys, SkewedTable
from hitmill.operators.spans import sessionize_events
from tests.support import assert_same_rows, collect_dicts


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, a third of them with the key "hot" and another third with a null key."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, (F.col("id") % 500).cast("string")
    )
    return spark.range(3000).withColumns(
        {"key": key, "rare": F.when(F.col("id") % 401 == 5, F.col("id"))}
    )


@pytest.mark.usefixtures("large_scale_plans")
def test_only_hot_keys_are_salted(skewed):
    salt_counts = dict(
        skewed.select("key", HotKeys.find(skewed, ["key"]).pieces())
        .distinct()
        .collect()
    )
    assert {key for key, count in salt_counts.items() if count > 1} == {"hot", None}


@pytest.mark.usefixtures("large_scale_plans")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), ("absent", 4)], "key string, value int"
    )
    assert_same_rows(
        collect_dicts(SkewedTable(skewed, ["key"]).join(lookup, how)),
        collect_dicts(skewed.join(lookup, "key", how)),
    )


@pytest.mark.usefixtures("large_scale_plans")
@pytest.mark.parametrize("slicing", ["by column", "in ranges", "hot groups"])
def test_sliced_windows_match_native_window_functions(skewed, slicing):
    df = (
        skewed.fillna("none").withColumn("band", F.floor(F.col("id") / 100))
        if slicing == "by column"
        else skewed
    )
    groups = {
        "by column": lambda: OrderedGroups.sliced_by(df, ["key"], ["id"], "band"),
        "in ranges": lambda: OrderedGroups.in_ranges(df, ["key"], ["id"]),
        "hot groups": lambda: OrderedGroups.with_hot_groups_split(
            df, HotKeys.find(df, ["key"]), ["id"]
        ),
    }[slicing]()
    id_col = F.col("id")
    window = Window.partitionBy("key").orderBy("id")
    sliced = groups.with_columns(
        a=running_sum(id_col),
        b=group_sum(id_col),
        c=lag_value(id_col),
        d=lead_value(id_col),
        e=last_non_null(F.col("rare")),
    )
    native_cols = {
        "a": F.sum(id_col).over(window),
        "b": F.sum(id_col).over(Window.partitionBy("key")),
        "c": F.lag(id_col).over(window),
        "d": F.lead(id_col).over(window),
        "e": F.last("rare", ignorenulls=True).over(window),
    }
    assert_same_rows(
        collect_dicts(sliced.rows.select("id", *native_cols)),
        collect_dicts(df.withColumns(native_cols).select("id", *native_cols)),
    )
    assert (
        max(
            row["count"]
            for row in groups.sliced.groupBy("key", groups.slice_column)
            .count()
            .collect()
        )
        < 300
    )


def test_session_continues_when_gap_equals_timeout(spark):
    times = (-11, -1, 9, 9, 20, 29, 39, 50)
    events = spark.createDataFrame(
        [(None, time, 1) for time in times], "k int, t long, n int"
    )
    sessions = (
        sessionize_events(events, ["k"], "t", 10, {"n": F.sum})
        .orderBy("span_no")
        .select("span_no", "start", "end", "n")
    )
    assert list(map(tuple, sessions.collect())) == [
        (1, -11, 9, 4),
        (2, 20, 39, 3),
        (3, 50, 50, 1),
    ]


@pytest.mark.usefixtures("large_scale_plans")
def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample([f"c{n:03}" for n in range(60)], 60)
    edges = [
        *itertools.pairwise(chain),
        *(("hub", f"s{n}") for n in range(60)),
        ("alone", "alone"),
    ]
    components = dict(
        graphs.connected_components(
            spark.createDataFrame(edges, "src string, dst string")
        ).collect()
    )
    assert components == {f"c{n:03}": "c000" for n in range(1, 60)} | {
        f"s{n}": "hub" for n in range(60)
    }


def test_shortest_distances_handle_long_paths_and_cycles(spark):
    edges = [(f"n{n}", f"n{n + 1}") for n in range(12)] + [
        ("n3", "n1"),
        ("a", "n1"),
        ("z", "n0"),
        ("n12", "a"),
    ]
    origins = spark.createDataFrame([("n0",), ("a",)], "node string")
    actual = graphs.shortest_distances(
        origins, spark.createDataFrame(edges, "src string, dst string")
    ).collect()
    expected = [
        ("a", 0, "a"),
        ("n0", 0, "n0"),
        *((f"n{n}", n, "a") for n in range(1, 13)),
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize(
    "edges",
    [[], [("a", "b", 1), ("b", "a", 3), ("c", "a", 1), ("c", "b", 2)], [("a", "b", 1)]],
)
def test_page_rank_with_all_no_or_some_dangling_nodes(spark, edges):
    scores = dict.fromkeys("abc", 1 / 3)
    out_weights = {
        node: sum(weight for src, _, weight in edges if src == node) for node in scores
    }
    for _ in range(3):
        dangling_share = (
            sum(score for node, score in scores.items() if not out_weights[node]) / 3
        )
        incoming = {
            node: sum(
                scores[src] * w / out_weights[src]
                for src, dst, w in edges
                if dst == node
            )
            for node in scores
        }
        scores = {
            node: 0.05 + 0.85 * (incoming[node] + dangling_share) for node in scores
        }
    nodes = spark.createDataFrame([(node,) for node in scores], "node string")
    ranked = graphs.page_rank(
        nodes,
        spark.createDataFrame(edges, "src string, dst string, weight long"),
        3,
        0.85,
        "#",
    )
    assert dict(ranked.collect()) == pytest.approx(scores)


@pytest.mark.usefixtures("large_scale_plans")
def test_similarity_join_matches_every_set_with_a_similar_known_set(spark):
    rng = random.Random(0)
    sets = {
        str(n): set(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(1, 12)))
        for n in range(300)
    }
    known = set(list(sets)[:100])

    def jaccard(a, b):
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    rows = [(item, sorted(tokens), item in known) for item, tokens in sets.items()]
    matches = find_similar_matches(
        spark.createDataFrame(rows, "item string, tokens array<string>, known boolean"),
        0.5,
    )
    pairs = matches.collect()
    expected = [
        item
        for item in sets.keys() - known
        if any(jaccard(item, other) >= 0.5 for other in known)
    ]
    assert sorted(pair.item for pair in pairs) == sorted(expected)
    assert {pair.partner for pair in pairs} <= known
    assert all(
        pair.similarity == jaccard(pair.item, pair.partner) >= 0.5 for pair in pairs
    )


def test_similarity_join_finds_matches_and_bounds_candidates_despite_many_near_misses(
    spark,
):
    common = [f"common{n}" for n in range(30)]

    def make_rows(prefix, count, known):
        return [
            (f"{prefix}{n}", common + [f"{prefix}{n}-{k}" for k in range(17)], known)
            for n in range(count)
        ]

    query_rows = make_rows("seeker", 400, False)
    match_rows = [
        (f"of-{item}", tokens[:32] + [f"{item}+{k}" for k in range(15)], True)
        for item, tokens, _ in query_rows[:40]
    ]
    rows = query_rows + match_rows + make_rows("decoy", 4000, True)
    sets = spark.createDataFrame(
        rows, "item string, tokens array<string>, known boolean"
    )
    with mock.patch.object(
        similarity, "_best_partners", wraps=similarity._best_partners
    ) as best_partners_spy:
        pairs = find_similar_matches(sets, 0.5).collect()
    assert sorted(pair.partner for pair in pairs) == sorted(
        item for item, *_ in match_rows
    )
    assert sum(
        call.args[0].count() for call in best_partners_spy.call_args_list
    ) < 100 * len(query_rows)


def test_similarity_join_finds_match_when_shorter_near_misses_cover_all_shared_tokens(
    spark,
):
    common = [f"common{n}" for n in range(35)]

    def make_row(item, shared_tokens, unique_count, known):
        return item, shared_tokens + [f"{item}-{k}" for k in range(unique_count)], known

    near_misses = [
        make_row(f"decoy{n}", common[: n % 35] + common[n % 35 + 1 :], 9, True)
        for n in range(4000)
    ]
    query_rows = [make_row(f"seeker{n}", common, 25, False) for n in range(20)]
    rows = [
        *near_misses,
        *query_rows,
        make_row("partner", common, 10, True),
        make_row("loner", common, 26, False),
    ]
    matches = find_similar_matches(
        spark.createDataFrame(rows, "item string, tokens array<string>, known boolean"),
        0.5,
    )
    assert sorted(matches.collect()) == sorted(
        (item, "partner", 0.5) for item, *_ in query_rows
    )


def test_lsh_uses_long_bands_and_keeps_recall_when_all_tokens_are_frequent(spark):
    rng = random.Random(0)
    vocabulary = [*map(str, range(60))]
    known_sets = [rng.sample(vocabulary, 12) for _ in range(6000)]
    at_threshold = [
        tokens[:8] + rng.sample(sorted({*vocabulary} - {*tokens}), 4)
        for tokens in known_sets[:400]
    ]
    query_sets = at_threshold + [rng.sample(vocabulary, 12) for _ in range(5600)]
    rows = [
        (f"{known}-{n}", tokens, known)
        for known, sets in enumerate([query_sets, known_sets])
        for n, tokens in enumerate(sets)
    ]
    sets = spark.createDataFrame(rows, "id string, tokens array<string>, known int")
    sets = sets.selectExpr(
        "id",
        "transform(tokens, token -> xxhash64(token)) AS tokens",
        "known = 1 AS known",
    )
    with mock.patch.object(
        similarity, "_band_keys", wraps=similarity._band_keys
    ) as band_keys_spy:
        pairs = set(similarity._filter_pairs_by_bounds(sets, 0.5).collect())
    assert len(set(band_keys_spy.call_args.args[1])) == 1
    assert sum((f"0-{n}", f"1-{n}") in pairs for n in range(400)) >= 0.97 * 400


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tmp_path):
    values = spark.range(40_000).withColumn("value", F.md5(F.col("id").cast("string")))
    write_bloom_filter(values.filter("id < 20000"), "value", str(tmp_path / "filter"))
    positives = probe_bloom_filter(values, "value", str(tmp_path / "filter")).filter(
        "maybe_seen"
    )
    assert positives.filter("id < 20000").count() == 20_000
    assert positives.filter("id >= 20000").count() < 100
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 3 * 20_000


def test_hash_chain_keys_match_exactly_on_common_file_prefix_across_chunks(spark):
    lines = (
        spark.range(1, 40_001)
        .toDF("line_no")
        .withColumn("file_id", F.explode(F.lit([0, 1, 20_000])))
    )
    keyed = key_by_hash_chain(
        lines.withColumn(
            "digest", (F.col("line_no") == F.col("file_id")).cast("string")
        )
    )
    files_by_key = keyed.groupBy("key", "shelf").agg(
        F.array_sort(F.collect_list("file_id")).cast("string").alias("files")
    )
    expected = {"[0, 20000]": 19_999, "[0]": 20_001, "[20000]": 20_001, "[1]": 40_000}
    assert dict(files_by_key.groupBy("files").count().collect()) == expected


def test_range_join_matches_timestamps_to_containing_periods(spark):
    rng = random.Random(0)
    starts = [rng.randint(-(10**digits), 10**digits) for digits in [1, 3, 6, 18] * 50]
    periods = [
        (n, n % 3, since, since + rng.choice([0, 1, 16, 17, 5000, 2**62]))
        for n, since in enumerate(starts)
    ]
    events = {
        (key, bound + offset)
        for _, key, *bounds in periods
        for bound in bounds
        for offset in (-1, 0)
    }
    events_df = spark.createDataFrame([*events], "key int, at bigint")
    periods_df = spark.createDataFrame(
        periods, "n int, key int, since bigint, until bigint"
    )
    assert sorted(
        join_periods(events_df, periods_df, "at", ["key"]).collect()
    ) == sorted(
        (key, ts, n)
        for key, ts in events
        for n, period_key, since, until in periods
        if key == period_key and since <= ts < until
    )


def test_precomputed_hash_chains_span_chunks_with_duplicate_and_null_line_numbers(
    spark,
):
    line_numbers = [-1, 1, 2, 2, 20_000, 20_001, 70_000, None]
    rows = [
        (file_id, line_no, None if line_no == 20_001 else str(line_no))
        for file_id in (1, None)
        for line_no in line_numbers
    ]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no bigint, digest string")
    window = (
        Window.partitionBy("file_id")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    key_halves = (
        F.bit_xor(F.xxhash64(*cols)).over(window)
        for cols in (("line_no", "digest"), ("digest", "line_no"))
    )
    expected = lines.dropna(subset=["file_id", "line_no"]).select(
        "line_no", F.format_string("%016X%016X", *key_halves)
    )
    for chains in (None, compute_hash_chains(lines)):
        keyed = key_by_hash_chain(lines, chains=chains)
        assert sorted(keyed.select("line_no", F.hex("key")).collect()) == sorted(
            expected.collect()
        )
