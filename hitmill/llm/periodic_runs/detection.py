"""Detect and collapse periodic runs. Each text is processed independently, so no shuffle is needed."""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from hitmill.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from hitmill.llm.periodic_runs.maximal_pairs import RunRule, find_runs
from hitmill.llm.spellings import WordVocabulary
from hitmill.llm.texts import apply_text_udf

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_FINDINGS_TYPE = pa.struct(
    {"n_words": pa.int64(), "runs": pa.list_(_RUN_TYPE), "collapsed": pa.string()}
)


def periodic_runs(text: Column | str, rule: RunRule = RunRule()) -> Column:
    """Return a struct with a text's `n_words`, its periodic `runs` and the `collapsed` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a span that repeats
    its first `period` words, using the smallest such period, and cannot be extended in either direction.
    Runs have a `start` and a `length`, may overlap, and are sorted by start and period. `collapsed`
    drops every word after the first period of each run and joins the rest with single spaces.

    A null or blank text has no words or runs and collapses to an empty string. Duplicate rows each
    get their own result. Memory usage is proportional to the longest text.
    """
    return apply_text_udf(
        functools.partial(_detect_runs, rule=rule), _FINDINGS_TYPE, text
    )


def _detect_runs(texts: pa.Array, rule: RunRule) -> pa.Array:
    words = WordVocabulary.of(texts)
    row_indices = lengths_to_parent_indices(words.counts)
    offsets = lengths_to_offsets(words.counts)
    # Give each text a disjoint symbol range, so the batch shares one suffix array and no match spans two texts.
    starts, lengths, periods = find_runs(
        np.append(row_indices * len(words.distinct) + words.numbers, -1), rule
    ).T

    run_fields = [starts - offsets[row_indices[starts]], lengths.copy(), periods.copy()]
    runs = pa.ListArray.from_arrays(
        starts.searchsorted(offsets),
        pa.StructArray.from_arrays(run_fields, fields=[*_RUN_TYPE]),
    )
    repeat_starts, repeat_ends = (
        np.bincount(starts + shift, minlength=len(row_indices) + 1)
        for shift in (periods, lengths)
    )
    retained_words = words.select(np.cumsum(repeat_starts - repeat_ends)[:-1] == 0)
    collapsed = pc.binary_join(
        retained_words, pa.scalar(" ", words.distinct.type)
    ).cast(pa.string())
    return pa.StructArray.from_arrays(
        [words.counts, runs, collapsed], fields=[*_FINDINGS_TYPE]
    )
