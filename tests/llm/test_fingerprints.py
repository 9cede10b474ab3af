"""Tests for fingerprint subtraction and decoding (peeling), checked against multiset differences."""

import base64
import random
from collections import Counter

from hitmill.llm.fingerprints import (
    DEFAULT_WIDTH,
    fingerprint,
    diff_fingerprints,
    paragraph_digests,
    diff_versions,
)
from tests.llm.support import EDGE_CASE_ROWS, apply_to_texts, make_documents


def count_paragraphs(text):
    return Counter(filter(None, map(str.strip, (text or "").split("\n"))))


def numbered(*numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_diff_versions_recovers_any_number_of_changed_paragraphs(spark):
    rng = random.Random(1)
    texts = [
        numbered(*rng.choices(range(size + 1), k=size))
        for size in [*range(40), 300, 300, 5000]
    ]
    texts += [text for _, text in EDGE_CASE_ROWS]
    versions_df = make_documents(
        spark, [*zip(texts, texts[1:], strict=False)], "old string, new string"
    )
    rows = versions_df.select(
        "*", diff_versions("old", "new"), *map(paragraph_digests, ["old", "new"])
    ).collect()
    for old, new, diff, old_digests, new_digests in rows:
        before = count_paragraphs(old)
        after = count_paragraphs(new)
        assert Counter(map(dict(old_digests).get, diff.removed)) == before - after
        assert Counter(map(dict(new_digests).get, diff.added)) == after - before
        assert diff.likeness == (
            (before & after).total() / (before | after).total() if before | after else 1
        )
    assert max(row[2].width for row in rows) > 100 * DEFAULT_WIDTH


def test_diff_fingerprints_decodes_small_edits_and_returns_null_for_large_edits(spark):
    original = numbered(*range(5000))
    pairs = [
        (original, numbered(*range(2, 5001))),
        (original, numbered(*range(100, 5000))),
    ]
    fingerprints_df = (
        make_documents(spark, pairs, "old string, new string")
        .select(*map(fingerprint, ["old", "new"]))
        .toDF("a", "b")
    )
    small_diff, large_diff = (
        row[0] for row in fingerprints_df.select(diff_fingerprints("a", "b")).collect()
    )
    assert (
        len(small_diff.removed),
        len(small_diff.added),
        small_diff.likeness,
        small_diff.width,
    ) == (2, 1, 4998 / 5001, DEFAULT_WIDTH)
    assert large_diff is None


def test_diff_is_null_for_null_fingerprints_or_mismatched_widths(spark):
    df = make_documents(spark, ["a"]).select(
        fingerprint("text").alias("a"), fingerprint("text", 16).alias("b")
    )
    df = df.selectExpr("*", "CAST(NULL AS string) AS missing")
    diffs_df = df.select(diff_fingerprints("a", "b"), diff_fingerprints("a", "missing"))
    assert diffs_df.first() == (None, None)


def test_fingerprint_has_fixed_size_and_depends_only_on_paragraphs(spark):
    texts = [
        "a\nb",
        " b \n\na\r\n",
        "a\nb\nb",
        "a\nB",
        None,
        "",
        numbered(*range(9000)),
    ]
    fingerprints = apply_to_texts(spark, fingerprint, texts)
    assert [fingerprints.index(fp) for fp in fingerprints] == [0, 0, 2, 3, 4, 4, 6]
    assert {*map(len, fingerprints)} == {64 * DEFAULT_WIDTH}
    assert apply_to_texts(spark, fingerprint, []) == []


def test_corrupt_fingerprints_yield_null_without_affecting_other_rows(spark):
    valid_fp, empty_fp = apply_to_texts(spark, fingerprint, ["a", ""])
    wide_fps = apply_to_texts(
        spark, lambda text: fingerprint(text, 2 * DEFAULT_WIDTH), ["a", "a\nb"]
    )
    # Deliberately corrupt the table: with its first section zeroed, peeling could loop forever.
    table = base64.b64decode(valid_fp)
    corrupt_fp = base64.b64encode(
        table[len(table) // 3 :].rjust(len(table), b"\0")
    ).decode()
    pairs = [
        (corrupt_fp, empty_fp),
        (valid_fp, empty_fp),
        (valid_fp[:-5], empty_fp[:-5]),
        tuple(wide_fps),
        ("é" + valid_fp[1:], valid_fp),
        (valid_fp, valid_fp),
    ]
    fingerprints_df = make_documents(spark, pairs, "a string, b string").coalesce(1)
    similarities = [
        row[0]
        for row in fingerprints_df.select(
            diff_fingerprints("a", "b")["likeness"]
        ).collect()
    ]
    assert similarities == [None, 0.0, None, 0.5, None, 1.0]
