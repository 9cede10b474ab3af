"""Detect short licence notices with fuzzy matching, tolerating typos and corrupted text.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly. A single
Aho-Corasick pass finds all seeds, and bounded edit-distance matching runs only around those hits.

Texts and notices are normalized to alphanumeric runs joined by single spaces, with A-Z lowercased.
Word counts use a coarser tokenization, in which every non-ASCII character is a word character.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from hitmill.llm.arrays import lengths_to_offsets, ranges
from hitmill.llm.texts import CharacterBuffer, apply_text_udf

# Names of the most common licences, mapped to their labels.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# The licence names, plus phrases commonly used to grant or reserve rights.
NOTICES = LICENSE_NAMES | {
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2.0": "apache",
    "gnu gpl": "gpl",
    "gplv2": "gpl",
    "gplv3": "gpl",
    "lgplv3": "lgpl",
    "agplv3": "agpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "cc by 4.0": "cc-by",
    "creative commons attribution": "cc-by",
    "cc by-sa": "cc-by-sa",
    "creative commons attribution-sharealike": "cc-by-sa",
    "cc by-nc": "cc-by-nc",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "cc by-nc-sa": "cc-by-nc-sa",
    "creative commons attribution-noncommercial-sharealike": "cc-by-nc-sa",
    "cc by-nc-nd": "cc-by-nc-nd",
    "creative commons attribution-noncommercial-noderivatives": "cc-by-nc-nd",
    "cc by-nd": "cc-by-nd",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "cc0 1.0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
    # SPDX identifiers. Those that are also ordinary words require the "license-identifier" prefix.
    "license-identifier: mit": "mit",
    "license-identifier: apache": "apache",
    "bsd-2-clause": "bsd",
    "bsd-3-clause": "bsd",
    "gpl-2.0": "gpl",
    "gpl-3.0": "gpl",
    "lgpl-2.1": "lgpl",
    "lgpl-3.0": "lgpl",
    "agpl-3.0": "agpl",
    "mpl-2.0": "mpl",
}

_WORD_RE = re.compile(r"[^\W_]+")

_FINDING_TYPE = pa.struct(
    {
        "label": pa.string(),
        "notice": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "word": pa.int64(),
        "edits": pa.int32(),
        "score": pa.float64(),
        "superseded": pa.bool_(),
        "is_plain": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}
)


def scan_licenses(
    text: Column | str,
    notices: Mapping[str, str] = NOTICES,
    characters_per_edit: int = 12,
    most_edits: int = 3,
) -> Column:
    """Return a struct with the text's `n_words` and all its `findings`, ordered by start offset.

    Each finding has the `label` and `notice`, its `start` and exclusive `end` in code points, the index
    of its first `word`, the number of `edits`, and a `score`, the fraction of the notice that matched. Findings
    cover whole words. A finding is `superseded` if it overlaps one with a different label that matches more
    characters, such as "general public license" within "lesser general public license". `is_plain` is true
    if it neither contains nor is adjacent to a non-ASCII character, such as a curly quotation mark.

    A notice allows one edit per `characters_per_edit` characters. A shorter notice still allows one edit in a
    word of more than half that length, such as "license", while the acronym next to it must match exactly.

    Null texts are treated as empty. Duplicate rows are scanned independently, other columns are ignored,
    and empty input produces empty output.
    """
    return apply_text_udf(
        _NoticeMatcher(notices, characters_per_edit, most_edits),
        _SCAN_RESULT_TYPE,
        text,
    )


class _Notice(NamedTuple):
    phrase: str
    label: str
    words: str
    edits: int
    pattern: "regex.Pattern"


class _Match(NamedTuple):
    """An occurrence of a notice, with offsets into the normalized text."""

    start: int
    end: int
    edits: int
    notice: _Notice

    @property
    def intact(self) -> int:
        return len(self.notice.words) - self.edits


class _NoticeMatcher:
    def __init__(
        self, notices: Mapping[str, str], characters_per_edit: int, most_edits: int
    ):
        self._notices = []
        seed_postings = defaultdict(list)
        for notice_id, (phrase, label) in enumerate(notices.items()):
            words = " ".join(_WORD_RE.findall(phrase.encode().lower().decode()))
            if not words:
                raise ValueError(f"the notice {phrase!r} has no word")
            edits, fuzzy_pattern = _get_edit_tolerance(
                words, characters_per_edit, most_edits
            )
            pattern = regex.compile(f"(?b)(?<= )(?! ){fuzzy_pattern}(?<! )(?= )")
            self._notices.append(_Notice(phrase, label, words, edits, pattern))
            seed_bounds = [len(words) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(seed_bounds, seed_bounds[1:], strict=False):
                seed_postings[words[start:end]].append((notice_id, end))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seed_postings.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def __call__(self, texts: pa.Array) -> list[dict]:
        characters = CharacterBuffer.of(pc.ascii_lower(texts))
        is_alphanumeric = characters.classify(np.strings.isalnum)
        words, coarse_words = map(
            characters.stretches,
            (is_alphanumeric, is_alphanumeric | (characters.points > 0x7F)),
        )
        # In `normalized`, word i follows the space at `space_offsets[i]`.
        space_offsets = lengths_to_offsets(words.lengths + 1)
        code_points = np.full(space_offsets[-1] + 1, ord(" "), "<u4")
        code_points[ranges(space_offsets[:-1] + 1, words.lengths)] = words.letters
        normalized = code_points.tobytes().decode("utf-32-le")

        def iter_findings(row: int) -> Iterator[dict]:
            row_start = space_offsets[words.bounds[row]]
            row_end = space_offsets[words.bounds[row + 1]]
            matches = self._matches(normalized[row_start : row_end + 1])
            for match, superseded in zip(
                matches, _flag_superseded(matches), strict=True
            ):
                first_word, next_word = space_offsets.searchsorted(
                    [row_start + match.start - 1, row_start + match.end]
                )
                start = words.starts[first_word]
                end = words.ends[next_word - 1]
                yield {
                    "label": match.notice.label,
                    "notice": match.notice.phrase,
                    "start": start - characters.bounds[row],
                    "end": end - characters.bounds[row],
                    "word": coarse_words.ends.searchsorted(start)
                    - coarse_words.bounds[row],
                    "edits": match.edits,
                    "score": match.intact / len(match.notice.words),
                    "superseded": superseded,
                    "is_plain": characters.string[
                        max(start - 1, 0) : end + 1
                    ].isascii(),
                }

        return [
            {"n_words": n, "findings": [*iter_findings(row)]}
            for row, n in enumerate(coarse_words.counts.tolist())
        ]

    def _matches(self, normalized: str) -> list[_Match]:
        """Verify the candidate notice around each seed hit. The text must start and end with a space."""
        hits = self._seeds.iter(normalized) if self._notices else ()
        candidates = {
            (notice_id, last + 1 - seed_end)
            for last, postings in hits
            for notice_id, seed_end in postings
        }
        matches = {}
        for notice_id, start in sorted(candidates):
            notice = self._notices[notice_id]
            if start > 0 and normalized.startswith(f" {notice.words} ", start - 1):
                matches[start, notice_id] = _Match(
                    start, start + len(notice.words), 0, notice
                )
            elif notice.edits:
                margin = notice.edits + 1
                offset = max(start - margin, 0)
                if match := notice.pattern.search(
                    normalized[offset : start + len(notice.words) + margin]
                ):
                    verified = _Match(
                        offset + match.start(),
                        offset + match.end(),
                        sum(match.fuzzy_counts),
                        notice,
                    )
                    matches.setdefault((verified.start, notice_id), verified)
        return _keep_closest_matches([matches[key] for key in sorted(matches)])


def _get_edit_tolerance(
    words: str, characters_per_edit: int, most_edits: int
) -> tuple[int, str]:
    """Return the number of edits allowed for a notice and the corresponding fuzzy regex pattern."""
    edits = min(len(words) // characters_per_edit, most_edits)
    longest = max(words.split(" "), key=len)
    if (
        edits
        or not most_edits
        or longest == words
        or 2 * len(longest) <= characters_per_edit
    ):
        return edits, f"(?:{regex.escape(words)}){{e<={edits}}}"
    prefix, word, suffix = map(regex.escape, words.partition(longest))
    # "Licensed" and "licenses" are distinct words, not misspellings.
    return 1, f"{prefix}(?!{word}[ds] )(?:{word}){{e<=1}}{suffix}"


def _keep_closest_matches(matches: list[_Match]) -> list[_Match]:
    """Drop a fuzzy match if another notice with the same label matches the same span at least as closely."""
    closest = {}
    for match in sorted(matches, key=lambda match: match.edits):
        closest.setdefault((match.start, match.end, match.notice.label), match)
    return [
        m
        for m in matches
        if not m.edits or closest[m.start, m.end, m.notice.label] is m
    ]


def _flag_superseded(matches: list[_Match]) -> list[bool]:
    """Flag each match that overlaps one with a different label and more matched characters.

    `matches` must be sorted by start offset.
    """
    superseded, active = [False] * len(matches), []
    for current, match in enumerate(matches):
        active = [earlier for earlier in active if matches[earlier].end > match.start]
        for earlier in active:
            if matches[earlier].notice.label != match.notice.label:
                superseded[earlier] |= match.intact > matches[earlier].intact
                superseded[current] |= matches[earlier].intact > match.intact
        active.append(current)
    return superseded
