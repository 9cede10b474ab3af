"""Match a column against lists of globs, suffixes or signatures.

Every matcher takes `(rule_id, pattern)` pairs and returns an array of the matching rule ids.
The array may be null and may contain nulls and duplicates; `array_min` returns the first rule.
Matchers are column expressions, so they need no shuffle, cannot cause skew and also work on streams.
"""

import functools
import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hitmill.functions.globs import GLOB_TYPE, globs_to_regex, matches_glob, parse_glob
from hitmill.functions.lookup import LiteralLookupTable
from hitmill.functions.regexes import (
    to_jvm_regex,
    to_python_regex,
    has_repeated_group,
    extract_required_literals,
    map_to_shortest_prefix,
    build_keyword_regex,
)

RulePatterns = tuple[tuple[int, str], ...]

# Signatures are indexed by at most this many characters of a required literal.
_INDEX_WORD_LENGTH = 16

# Paths often share a prefix, so globs need longer index keywords.
_GLOB_WORD_LENGTH = 64

_MAX_COMPILED_GLOBS = 24


def empty_rule_ids() -> Column:
    """Return an empty array of rule ids."""
    return F.array().cast("array<bigint>")


def matching_globs(text: Column, globs: RulePatterns) -> Column:
    """Return the ids of the globs that match the entire text, case-sensitively. `*` also matches slashes.

    Short lists are compiled into one regex. Longer lists are prefiltered in a single scan for each
    glob's longest literal.
    """
    if len(globs) <= _MAX_COMPILED_GLOBS:
        conditions = [
            (rule_id, text.rlike(globs_to_regex([glob]))) for rule_id, glob in globs
        ]
        return F.when(
            text.rlike(globs_to_regex(glob for _, glob in globs)),
            _collect_matching_ids(conditions),
        )
    parsed_rules = [
        {"id": rule_id, "glob": parse_glob(glob)} for rule_id, glob in globs
    ]
    rule_type = f"struct<id: bigint, glob: {from_arrow_type(GLOB_TYPE).simpleString()}>"
    keywords = (
        max(rule["glob"]["head"], rule["glob"]["marker"], key=len)[:_GLOB_WORD_LENGTH]
        for rule in parsed_rules
    )
    index = _KeywordIndex([*zip(keywords, parsed_rules, strict=True)], rule_type)
    return F.filter(
        index.filed_for(text), lambda rule: matches_glob(text, rule["glob"])
    )["id"]


def matching_suffixes(text: Column, suffixes: RulePatterns) -> Column:
    """Return the ids of the literal suffixes that the text ends with, using one lookup per distinct length."""
    ids_by_suffix = defaultdict(list)
    for rule_id, suffix in suffixes:
        ids_by_suffix[suffix].append(rule_id)
    table = LiteralLookupTable(ids_by_suffix, "array<bigint>")

    def lookup_suffix(length: Column) -> Column:
        return F.coalesce(
            table[F.substr(text.cast("binary"), -length, length).cast("string")],
            empty_rule_ids(),
        )

    lengths = F.lit(sorted({len(suffix.encode()) for suffix in ids_by_suffix})).cast(
        "array<int>"
    )
    return F.flatten(F.transform(lengths, lookup_suffix))


def is_valid_signature(pattern: str) -> bool:
    """Return whether the pattern is a valid regular expression."""
    try:
        return re.escape(pattern) == pattern or bool(
            regex.compile(to_python_regex(pattern))
        )
    except (regex.error, OverflowError, ValueError, KeyError):
        return False


def matching_signatures(agent: Column, signatures: RulePatterns) -> Column:
    """Return the ids of the signatures (valid regexes) that match anywhere in a non-empty user agent.

    A single scan of the agent finds the required literals, and only the few signatures indexed
    by those literals are evaluated. Signatures with no required literal are always evaluated.
    A Python UDF is used only if some signature is not JVM-compatible.
    """
    index = _build_signature_index(signatures)
    rule_ids = _collect_matching_ids(
        [(rule_id, agent.rlike(pattern)) for rule_id, pattern in index.unindexed]
    )
    if index.by_word:
        matched_rules = F.filter(
            index.by_word.filed_for(agent),
            lambda candidate: F.rlike(agent, candidate["regex"]),
        )
        rule_ids = F.concat(rule_ids, matched_rules["id"])
    if index.beyond_jvm:
        rule_ids = F.concat(rule_ids, _match_in_python(agent, index.beyond_jvm))
    return F.when(agent != "", rule_ids)


def _match_in_python(agent: Column, signatures: RulePatterns) -> Column:
    """Match with the `regex` module, which backtracks on the heap. Agents are prefiltered by required literal."""
    compiled = [
        (rule_id, regex.compile(to_python_regex(_strip_leading_wildcard(pattern))))
        for rule_id, pattern in signatures
    ]

    @F.arrow_udf("array<bigint>")
    def match(agents: pa.Array) -> pa.Array:
        rule_ids = (
            [rule_id for rule_id, pattern in compiled if text and pattern.search(text)]
            for text in agents.to_pylist()
        )
        return pa.array(rule_ids, pa.list_(pa.int64()))

    keywords = [
        literal[:_INDEX_WORD_LENGTH]
        for _, pattern in signatures
        for literal in extract_required_literals(pattern) or [""]
    ]
    is_candidate = agent.rlike(
        build_keyword_regex(sorted(set(map_to_shortest_prefix(keywords).values())))
    )
    return match(F.when(is_candidate, F.make_valid_utf8(agent)))


def _collect_matching_ids(conditions: list[tuple[int, Column]]) -> Column:
    return F.array(
        *(F.when(condition, rule_id) for rule_id, condition in conditions)
    ).cast("array<bigint>")


class _KeywordIndex:
    """Inverted index from required keywords to rules. The empty keyword matches every text."""

    def __init__(self, entries: Sequence[tuple[str, dict]], rule_type: str):
        prefixes = map_to_shortest_prefix(
            keyword for keyword, _ in entries if keyword
        ) | {"": ""}
        rules_by_keyword = defaultdict(list)
        for keyword, rule in entries:
            rules_by_keyword[prefixes[keyword]].append(rule)
        self._table = LiteralLookupTable(rules_by_keyword, f"array<{rule_type}>")
        self._has_empty_word = "" in rules_by_keyword
        self._finder = (
            build_keyword_regex(keywords)
            if (keywords := sorted(filter(None, rules_by_keyword)))
            else "((?!))"
        )

    def filed_for(self, text: Column) -> Column:
        """Return the candidate rules whose keyword occurs in the text, using a single scan."""
        keywords = F.array_distinct(F.regexp_extract_all(text, F.lit(self._finder), 1))
        keywords = F.array_append(keywords, "") if self._has_empty_word else keywords
        return F.flatten(F.transform(keywords, lambda keyword: self._table[keyword]))


class _SignatureIndex(NamedTuple):
    by_word: _KeywordIndex | None
    unindexed: RulePatterns
    beyond_jvm: RulePatterns


@functools.lru_cache(maxsize=16)
def _build_signature_index(signatures: RulePatterns) -> _SignatureIndex:
    jvm_patterns = {
        pattern: to_jvm_regex(_strip_leading_wildcard(pattern))
        for _, pattern in signatures
        if _is_jvm_compatible(pattern)
    }
    keywords = {
        pattern: [
            literal[:_INDEX_WORD_LENGTH]
            for literal in extract_required_literals(pattern)
        ]
        for pattern in jvm_patterns
    }
    entries = [
        (keyword, {"id": rule_id, "regex": jvm_patterns[pattern]})
        for rule_id, pattern in signatures
        for keyword in sorted(set(keywords.get(pattern, ())))
    ]
    return _SignatureIndex(
        by_word=(
            _KeywordIndex(entries, "struct<id: bigint, regex: string>")
            if entries
            else None
        ),
        unindexed=tuple(
            (rule_id, jvm_patterns[pattern])
            for rule_id, pattern in signatures
            if keywords.get(pattern) == []
        ),
        beyond_jvm=tuple(
            (rule_id, pattern)
            for rule_id, pattern in signatures
            if pattern not in jvm_patterns
        ),
    )


def _strip_leading_wildcard(signature: str) -> str:
    """Remove a leading `.*` or the `+` of a leading `.+`; both are redundant and make a search quadratic."""
    return re.sub(r"\A(?:\.\*|(\.)\+)(?![?+])", r"\1", signature)


@functools.lru_cache(maxsize=1 << 16)
def _is_jvm_compatible(signature: str) -> bool:
    """Return whether the JVM can compile the signature and run it on an agent of any length."""
    try:
        if re.escape(signature) != signature:
            _get_jvm_regex_compiler(SparkSession.active())(to_jvm_regex(signature))
    except IllegalArgumentException:
        return False
    return not has_repeated_group(signature)


@functools.lru_cache(maxsize=1)
def _get_jvm_regex_compiler(spark: SparkSession):
    return spark._jvm.java.util.regex.Pattern.compile
