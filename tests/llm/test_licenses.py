"""Tests for license scanning. The misspelled notices are synthetic."""

import itertools
import random
import re

import pytest
from hypothesis import given

from hitmill.llm import queries
from hitmill.llm.licenses import LICENSE_NAMES, scan_licenses
from tests.llm.support import EDGE_CASE_ROWS, apply_to_texts, make_documents
from tests.support import batch_strategy, text_strategy


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def described(text, scan):
    return [
        (finding.label, text[finding.start : finding.end], finding.edits)
        for finding in scan.findings
        if not finding.superseded
    ]


@given(
    batch_strategy(
        text_strategy(
            "MIT ",
            "mit",
            "License",
            " license ",
            "Apache-",
            "general public\n",
            *"éd_\xa0",
        )
    )
)
def test_exact_license_names_match_consecutive_words(spark, texts):
    for text, scan in zip(
        texts, apply_to_texts(spark, scan_licenses, texts), strict=True
    ):
        words = split_words(text)
        expected = [
            (start, label)
            for start in range(len(words))
            for name, label in LICENSE_NAMES.items()
            if words[start : start + len(name.split())] == name.split()
        ]
        exact_matches = [
            finding
            for finding in scan.findings
            if finding.notice in LICENSE_NAMES
            and not finding.edits
            and finding.is_plain
        ]
        assert [(finding.word, finding.label) for finding in exact_matches] == expected
        assert scan.n_words == len(words)


def test_fuzzy_match_tolerates_allowed_edits_at_any_position(spark):
    rng = random.Random(0)
    notice = "redistribution and use in source and binary forms"

    def make_misspelled_text(num_edits):
        letters = list(notice)
        for pos in rng.sample(range(len(notice)), num_edits):
            letters[pos] = rng.choice(["", "x", letters[pos] + "x"])
        return f"some words first, {''.join(letters)}, and some after"

    edit_counts = [1, 2, 3] * 100
    for num_edits, scan in zip(
        edit_counts,
        apply_to_texts(spark, scan_licenses, [*map(make_misspelled_text, edit_counts)]),
        strict=True,
    ):
        assert [
            (finding.label, finding.edits <= num_edits) for finding in scan.findings
        ] == [("bsd", True)]


def test_seeded_search_matches_brute_force_edit_distance(spark):
    rng, notice = random.Random(2), "abba baab abab"

    def edit_distance(text):
        row = range(len(notice) + 1)
        for i, text_char in enumerate(text, 1):
            prev_row, row = row, [i]
            for j, notice_char in enumerate(notice):
                row.append(
                    min(
                        prev_row[j] + (text_char != notice_char),
                        prev_row[j + 1] + 1,
                        row[j] + 1,
                    )
                )
        return row[-1]

    def min_edit_distance(words):
        spans = (
            " ".join(words[start:stop])
            for start, stop in itertools.combinations(range(len(words) + 1), 2)
        )
        return min([3, *map(edit_distance, spans)])

    replacements = ["", "a", "b", " ", "ab"]
    texts = [
        "".join(
            rng.choice(replacements) if rng.random() < 0.2 else letter
            for letter in f"ab {notice} ba"
        )
        for _ in range(500)
    ]
    scans = apply_to_texts(
        spark,
        lambda text: scan_licenses(text, {notice: "x"}, characters_per_edit=7),
        texts,
    )
    actual = [min([3, *(finding.edits for finding in scan.findings)]) for scan in scans]
    assert actual == [min_edit_distance(text.split()) for text in texts] and {
        *actual
    } == {0, 1, 2, 3}


def test_spans_index_original_text_and_best_match_supersedes_others(spark):
    cases = {
        "🦊 (c) ALL  Rights -- Resreved.": [],
        "🦊 (c) ALL  Rights -- Reservd.": [
            ("all-rights-reserved", "ALL  Rights -- Reservd", 1)
        ],
        "Apache Licence": [("apache", "Apache Licence", 1)],
        "the GNU Lesser General Public License": [
            ("lgpl", "Lesser General Public License", 0)
        ],
        "Komm mit. Licensed under CC BY-NC 4.0": [("cc-by-nc", "CC BY-NC", 0)],
        "under the “MIT\xa0License”": [("mit", "MIT\xa0License", 0)],
        "GPLv3 or CC BY-NC-ND": [
            ("gpl", "GPLv3", 0),
            ("cc-by-nc-nd", "CC BY-NC-ND", 0),
        ],
        "SPDX-License-Identifier: Apache-2.0": [
            ("apache", "License-Identifier: Apache", 0)
        ],
        "submit license keys to the general public": [],
    }
    assert (
        dict(
            zip(
                cases,
                map(described, cases, apply_to_texts(spark, scan_licenses, [*cases])),
                strict=True,
            )
        )
        == cases
    )


def test_short_notice_allows_one_edit_outside_its_acronym(spark):
    # These misspellings are synthetic.
    word = "license"
    misspellings = {
        word[:pos] + edit + word[pos + 1 :]
        for pos in range(len(word))
        for edit in ("", "x", "x" + word[pos])
    }
    cases = {
        f"{name} {typo}": [(name, f"{name} {typo}", 1)]
        for name in ("mit", "bsd", "isc")
        for typo in misspellings
    } | {
        "under the MIT Licnse.": [("mit", "MIT Licnse", 1)],
        "a BSD licence applies": [("bsd", "BSD licence", 1)],
        "MIT License": [("mit", "MIT License", 0)],
        "MIT Licence": [("mit", "MIT Licence", 0)],
    }
    cases |= dict.fromkeys(
        [
            "MIX license",
            "its license",
            "BSD lcnse",
            "submit licnse",
            "MIT licenses",
            "CC BY-NA",
        ],
        [],
    )
    assert (
        dict(
            zip(
                cases,
                map(described, cases, apply_to_texts(spark, scan_licenses, [*cases])),
                strict=True,
            )
        )
        == cases
    )


def test_edge_case_rows_have_no_findings_and_matches_do_not_span_rows(spark):
    texts = [text for _, text in EDGE_CASE_ROWS] + ["MIT", "license"]
    assert apply_to_texts(spark, scan_licenses, texts) == [
        (len(split_words(text)), []) for text in texts
    ]
    assert apply_to_texts(spark, scan_licenses, []) == []
    assert apply_to_texts(
        spark, lambda text: scan_licenses(text, {}), ["MIT license"]
    ) == [(2, [])]
    with pytest.raises(ValueError, match="no word"):
        scan_licenses("text", {"--": "dashes"})


def test_license_scan_reports_exact_matches_even_when_superseded(spark, tmp_path):
    texts = [
        "MIT License or Lesser General Public License",
        "apache licence",
        None,
        "“MIT License”",
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert [
        row[:8] for row in sorted(queries.license_scan(spark, str(tmp_path)).collect())
    ] == [
        (0, 7, 2, 0, 4, "gpl,mit", "gpl,lgpl,mit", 1.0),
        (1, 2, 0, None, None, "", "apache", 13 / 14),
        (2, 0, 0, None, None, "", "", 0.0),
        (3, 2, 0, None, None, "", "mit", 1.0),
    ]
