"""Represent globs as structs that can be joined or looked up without compiling a regex for each row.

A glob matches the entire string, case-sensitively, and `*` also matches slashes. It is stored as the literal
segments between its wildcards. If `*` is the only wildcard, finding these segments in order is sufficient. A glob
with `?` or `[...]` also stores a `regex`, which is evaluated only on the few strings containing all its literals.
"""

import fnmatch
import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hitmill.functions.regexes import to_jvm_regex

GLOB_TYPE = pa.struct(
    {
        "head": pa.string(),
        "middles": pa.list_(pa.string()),
        # Null if the glob has no wildcards, in which case `head` is the entire glob.
        "tail": pa.string(),
        # The longest literal after the head.
        "marker": pa.string(),
        "regex": pa.string(),
    }
)

# Globs are indexed by a literal prefix of this length. Those with a shorter prefix are indexed under the empty string.
_INDEX_PREFIX_LENGTH = 4
_GLOB_INDEX_TYPE = pa.map_(pa.string(), pa.list_(GLOB_TYPE))

_WILDCARD_RE = re.compile(r"\*|\?|\[!?+\]?+[^\]]*+\]")


def globs_to_regex(globs: Iterable[str]) -> str:
    """Combine globs into a single `rlike` pattern that matches if any of them does."""
    # Globs have no POSIX character classes, so escape `:]` to keep it from being parsed as the end of one.
    alternatives = "|".join(map(fnmatch.translate, globs)).replace(":]", r"\:]")
    return to_jvm_regex(rf"\A(?:{alternatives or '(?!)'})")


def parse_glob(glob: str) -> dict:
    """Parse a glob into the fields of `GLOB_TYPE`."""
    literals = _WILDCARD_RE.split(glob)
    return {
        "head": literals[0],
        "middles": [*filter(None, literals[1:-1])],
        "tail": literals[-1] if len(literals) > 1 else None,
        "marker": max(literals[1:], key=len, default=""),
        "regex": (
            globs_to_regex([glob]) if set(_WILDCARD_RE.findall(glob)) - {"*"} else None
        ),
    }


def parse_globs(globs: Column | str) -> Column:
    """Parse and index an array column of globs for `matches_any_glob`. Null arrays count as empty; null globs are ignored."""

    def index_by_prefix(patterns: list[str] | None) -> dict[str, list[dict]]:
        globs_by_prefix = defaultdict(list)
        for glob in map(parse_glob, patterns or ()):
            globs_by_prefix[
                (
                    glob["head"][:_INDEX_PREFIX_LENGTH]
                    if len(glob["head"]) >= _INDEX_PREFIX_LENGTH
                    else ""
                )
            ].append(glob)
        return globs_by_prefix

    def parse(glob_lists: pa.Array) -> pa.Array:
        return pa.array(
            [*map(index_by_prefix, glob_lists.to_pylist())], _GLOB_INDEX_TYPE
        )

    return F.arrow_udf(parse, from_arrow_type(_GLOB_INDEX_TYPE))(F.array_compact(globs))


def matches_any_glob(text: Column, glob_index: Column) -> Column:
    """Check whether any glob from `parse_globs` matches, trying only those indexed under the text's prefix or the empty one."""

    def any_match_for_prefix(prefix: Column | str) -> Column:
        return F.exists(glob_index[prefix], lambda glob: matches_glob(text, glob))

    return (
        any_match_for_prefix(F.substring(text, 1, _INDEX_PREFIX_LENGTH))
        | any_match_for_prefix("")
    ).eqNullSafe(True)


def matches_glob(text: Column, glob: Column) -> Column:
    """Check whether a `GLOB_TYPE` struct matches the text."""
    head, tail = glob["head"], glob["tail"]

    def consume_literal(remaining: Column, literal: Column) -> Column:
        return F.when(
            remaining.contains(literal),
            F.substr(remaining, F.instr(remaining, literal) + F.length(literal)),
        )

    has_literals = F.aggregate(
        glob["middles"], F.substr(text, F.length(head) + 1), consume_literal
    ).endswith(tail)
    # Unlike `rlike`, `regexp_instr` caches the compiled pattern until a row has a different one.
    matches_regex = glob["regex"].isNull() | (F.regexp_instr(text, glob["regex"]) > 0)
    is_match = (
        F.when(tail.isNull(), text == head)
        .when(has_literals, matches_regex)
        .otherwise(False)
    )
    return text.startswith(head) & text.contains(glob["marker"]) & is_match
