"""Benchmark decontamination: BM25 candidate retrieval followed by n-gram verification of question and answer.

Benchmark items are indexed, and every passage of every document is a query. BM25 ignores word order,
so it also retrieves lightly paraphrased items; candidates are then verified by word n-gram overlap.
Words are lowercased alphanumeric sequences, so formatting and punctuation cannot hide a match.
In scripts written without spaces, each letter is treated as a word.

The index is shipped to the executors, so the corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.values import integer_divide
from hitmill.llm.arrays import (
    isin_sorted,
    to_list_array,
    lengths_to_parent_indices,
    ranges,
)
from hitmill.llm.texts import (
    CharacterBuffer,
    Words,
    apply_text_udf,
    whole_text,
    hash_word_ngrams,
)
from hitmill.llm.wand import BlockMaxIndex
from hitmill.operators.skew import with_group_aggregates
from hitmill.storage.scratch import materialize

# Standard BM25 parameters: k1 (term frequency saturation) and b (length normalization).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75

# Matches through a label such as "Answer:", or else through the end of the second-to-last sentence.
_QUESTION_PATTERN = r"(?is)\A(.*\banswer\s*:|.*[.?!\n]\s*(?=[^.?!\n]*[\p{L}\p{N}]))"

# Alternating start and end code points of the Thai, Lao, Tibetan, Burmese, Khmer, kana and Han Unicode blocks.
_UNSPACED_SCRIPT_BOUNDS = np.array(
    [
        0x0E00,
        0x10A0,
        0x1780,
        0x1800,
        0x3005,
        0x3100,
        0x3400,
        0xA000,
        0xF900,
        0xFB00,
        0xFF66,
        0xFFA0,
        0x20000,
        0x40000,
    ]
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Leak thresholds: enough overlap with a whole item, or near-total overlap with its question, answer or an excerpt.

    An item shorter than one n-gram must match in full. If it also lacks a question or an answer, it is a
    generic phrase that could occur in any text, so it must be delimited by punctuation or line breaks too.
    """

    # An item is retrieved if a passage reaches this fraction of the item's BM25 score against itself.
    retrieval_share: float = 0.4
    # N-gram size. A word of an item matches if it is part of an n-gram that also occurs in the text.
    run_words: int = 4
    least_overlap: float = 0.5
    least_part_overlap: float = 0.8
    least_part_words: int = 13
    # Size of the sliding window that defines an excerpt, regardless of item length.
    excerpt_words: int = 50
    # Longer items are indexed in chunks. Passages are twice this long and overlap by half, so no chunk is split.
    entry_words: int = 64
    # Maximum words per index. A larger benchmark is sharded, and each shard takes one pass over the corpus.
    index_words: int = 5_000_000


class Leak(NamedTuple):
    """A benchmark item found in a text. `start` and `end` are the code point offsets of the top-scoring passage."""

    item_id: int | None
    start: int
    end: int
    score: float
    overlap: float
    question_overlap: float
    answer_overlap: float


_LEAKS_TYPE = pa.list_(
    pa.struct(zip(Leak._fields, 3 * ["int64"] + 4 * ["float64"], strict=True))
)


def split_answers(items_df: DataFrame) -> DataFrame:
    """Split each item's `text`, returning `item_id`, `question` and `answer`.

    The answer is whatever follows the label "Answer:", or else the last sentence if there are several.
    """
    text = whole_text("text")
    question = F.coalesce(
        F.nullif(F.regexp_extract(text, _QUESTION_PATTERN, 1), F.lit("")), text
    )
    return items_df.select(
        "item_id",
        question.alias("question"),
        F.substr(text, F.length(question) + 1).alias("answer"),
    )


def find_leaks_by_document(
    docs_df: DataFrame,
    items_df: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return `doc_id` and `leaks` for every document, with one `Leak` per benchmark item found in its `text`.

    Items have the columns `item_id`, `question` and `answer`. Null texts, questions and answers are treated
    as empty, and an item with no words never matches. Duplicate documents each get a result, duplicate items
    count once, and other columns are ignored. An empty benchmark produces no leaks.
    """
    search_columns = _build_search_columns(items_df, rules)
    leaks_df = docs_df.select("doc_id", "text", next(search_columns).alias("leaks"))
    for shard_leaks in search_columns:
        leaks_df = materialize(leaks_df, "leaks").withColumn(
            "leaks", F.concat("leaks", shard_leaks)
        )
    return leaks_df.select("doc_id", F.sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return, unchanged, the rows whose `text` contains no benchmark item. No other column is inspected."""
    for shard, shard_leaks in enumerate(_build_search_columns(items_df, rules)):
        docs_df = (materialize(docs_df, "uncontaminated") if shard else docs_df).filter(
            F.size(shard_leaks) == 0
        )
    return docs_df


def _build_search_columns(
    items_df: DataFrame, rules: DecontaminationConfig
) -> Iterator[Column]:
    """Yield one column per index shard, listing the leaks of that shard's items found in `text`."""
    tokenized_df = items_df.select(
        "item_id",
        _hash_words("question").alias("question"),
        _hash_words("answer").alias("answer"),
    )
    tokenized_df = tokenized_df.distinct().select(
        F.monotonically_increasing_id().alias("item"),
        F.col("item_id").cast("bigint"),
        F.concat("question", "answer").alias("words"),
        F.size("question").alias("question_words"),
    )
    tokenized_df = materialize(
        tokenized_df.filter(F.size("words") > 0), "benchmark-items"
    )
    num_chunks = F.ceil(F.size("words") / rules.entry_words)
    totals_df = tokenized_df.agg(
        F.sum(F.size("words")), F.sum(num_chunks), F.sum(2 * num_chunks - 1)
    )
    total_words, total_chunks, num_entries = totals_df.fillna(1).first()
    postings_df = _build_postings(
        tokenized_df.withColumn("pieces", num_chunks),
        num_entries,
        total_words / total_chunks,
    )
    num_shards = -(-total_words // rules.index_words)
    for shard in range(num_shards):
        shard_tables = [
            df.filter(F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard).toArrow()
            for df in (tokenized_df, postings_df)
        ]
        yield apply_text_udf(_LeakSearcher(*shard_tables, rules), _LEAKS_TYPE, "text")


def _build_postings(
    items_df: DataFrame, num_entries: int, mean_length: float
) -> DataFrame:
    """Compute the BM25 `impact` of each `term` per `item` and chunk (`piece`), using frequencies across all items.

    An extra chunk overlaps each chunk boundary, so an excerpt is retrieved wherever it starts.
    """
    occurrences_df = items_df.select(
        "*", F.posexplode("words").alias("position", "term")
    )
    half_chunk_index = integer_divide(
        F.col("position") * F.col("pieces") * 2, F.size("words")
    )
    covering_chunks = F.sequence(
        F.greatest(half_chunk_index - 1, F.lit(0)),
        F.least(half_chunk_index, 2 * F.col("pieces") - 2),
    )
    occurrences_df = occurrences_df.withColumn("piece", F.explode(covering_chunks))
    chunk_length = (F.size("words") / F.col("pieces")).alias("length")
    term_counts_df = materialize(
        occurrences_df.groupBy("item", "piece", chunk_length, "term").count(),
        "benchmark-terms",
    )
    term_freq = F.col("count")
    doc_freq = F.col("holders")
    idf = F.log1p((num_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = _SATURATION * (
        1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * F.col("length") / mean_length
    )
    impact = idf * term_freq * (_SATURATION + 1) / (term_freq + length_norm)
    postings_df = with_group_aggregates(term_counts_df, ["term"], holders=F.count("*"))
    return postings_df.select("item", "piece", "term", impact.alias("impact"))


def _tokenize(texts: pa.Array) -> tuple[CharacterBuffer, Words]:
    characters = CharacterBuffer.of(pc.utf8_lower(texts))
    code_points = characters.points
    is_unspaced = (
        _UNSPACED_SCRIPT_BOUNDS.searchsorted(code_points, side="right") % 2 == 1
        if code_points.max(initial=0) >= _UNSPACED_SCRIPT_BOUNDS[0]
        else None
    )
    return characters, characters.stretches(
        characters.classify(np.strings.isalnum), is_unspaced
    )


def _hash_words(column: str) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        _, words = _tokenize(texts)
        return to_list_array(words.hashes(), words.counts)

    return apply_text_udf(hash_batch, pa.list_(pa.int64()), column)


def _runs(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    return hash_word_ngrams(hashes, np.array([len(hashes)]), ngram_size)[0]


@dataclass
class _CandidateText:
    """The word hashes of a text that retrieved at least one item, with their offsets into `string`."""

    string: str
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    _sorted_runs: dict[int, np.ndarray] = field(default_factory=dict)

    def sorted_runs(self, ngram_size: int) -> np.ndarray:
        if ngram_size not in self._sorted_runs:
            self._sorted_runs[ngram_size] = np.sort(_runs(self.hashes, ngram_size))
        return self._sorted_runs[ngram_size]

    def has_apart(self, phrase: np.ndarray) -> bool:
        """Return whether the phrase occurs delimited on both sides by more than spaces, or by the edge of the text."""

        def is_boundary(word_index: int) -> bool:
            is_edge = word_index in (0, len(self.hashes))
            return is_edge or bool(
                self.string[self.ends[word_index - 1] : self.starts[word_index]].strip(
                    " "
                )
            )

        positions = np.flatnonzero(
            _runs(self.hashes, len(phrase)) == _runs(phrase, len(phrase))
        )
        return any(
            is_boundary(position) and is_boundary(position + len(phrase))
            for position in positions
        )


class _LeakSearcher:
    """Retrieves and verifies leaks for one shard of benchmark items."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, rules: DecontaminationConfig
    ):
        self._rules = rules
        self._items = items.sort_by("item").combine_chunks()
        item_keys, chunks, terms, impacts = (
            column.to_numpy() for column in postings.columns
        )
        entry_keys, entry_ids = np.unique(
            self._items["item"].to_numpy().searchsorted(item_keys) << 32 | chunks,
            return_inverse=True,
        )
        self._item_of_entry = entry_keys >> 32
        # Normalize impacts so that every entry scores 1 against itself and a single threshold applies to all.
        normalized_impacts = impacts / np.bincount(entry_ids, impacts)[entry_ids]
        self._index = BlockMaxIndex(
            terms.view(np.uint64), entry_ids, normalized_impacts, rules.retrieval_share
        )

    def __call__(self, texts: pa.Array) -> list[list[Leak]]:
        characters, words = _tokenize(texts)
        hashes = words.hashes()
        stride = self._rules.entry_words
        passage_counts = np.maximum(
            -(-words.counts // stride) - 1, np.minimum(words.counts, 1)
        )
        passage_rows = lengths_to_parent_indices(passage_counts)
        passage_starts = words.bounds[passage_rows] + stride * ranges(0, passage_counts)
        passage_lengths = np.minimum(
            2 * stride, words.bounds[passage_rows + 1] - passage_starts
        )
        term_ids = self._index.term_numbers(hashes)[
            ranges(passage_starts, passage_lengths)
        ]
        passage_ids, entry_ids, scores = self._index.search(
            lengths_to_parent_indices(passage_lengths), term_ids
        )

        best_hits_by_row = defaultdict(dict)
        for hit in np.lexsort((passage_ids, -scores.round(9))):
            best_hits_by_row[passage_rows[passage_ids[hit]]].setdefault(
                self._item_of_entry[entry_ids[hit]], hit
            )
        leaks = [[] for _ in range(len(texts))]
        for row, hits in best_hits_by_row.items():
            row_slice = slice(*words.bounds[row : row + 2])
            candidate = _CandidateText(
                characters.string,
                words.starts[row_slice],
                words.ends[row_slice],
                hashes[row_slice],
            )
            for item_index, hit in hits.items():
                if overlaps := self._verified(item_index, candidate):
                    first_word = passage_starts[passage_ids[hit]]
                    row_offset = characters.bounds[row]
                    span = (
                        words.starts[first_word] - row_offset,
                        words.ends[first_word + passage_lengths[passage_ids[hit]] - 1]
                        - row_offset,
                    )
                    leaks[row].append(
                        Leak(
                            self._items["item_id"][item_index].as_py(),
                            *span,
                            scores[hit],
                            *overlaps,
                        )
                    )
        return leaks

    def _verified(
        self, item_index: int, candidate: _CandidateText
    ) -> tuple[float, float, float] | None:
        """Return the overlap ratios of the item, its question and its answer, or None if it is not a leak."""
        rules = self._rules
        words = self._items["words"][item_index].values.to_numpy().view(np.uint64)
        ngram_size = min(rules.run_words, len(words))
        matched = (
            np.convolve(
                isin_sorted(
                    _runs(words, ngram_size), candidate.sorted_runs(ngram_size)
                ),
                np.ones(ngram_size),
            )
            > 0
        )
        parts = np.split(matched, [self._items["question_words"][item_index].as_py()])
        is_phrase = ngram_size < rules.run_words and not all(map(len, parts))
        if not matched.any() or (is_phrase and not candidate.has_apart(words)):
            return None
        part_overlaps = [part.sum() / max(len(part), 1) for part in parts]
        eligible_parts = [
            part for part in parts if part.sum() >= max(rules.least_part_words, 1)
        ]
        has_part_match = any(
            part.mean() >= rules.least_part_overlap for part in eligible_parts
        )
        max_excerpt_overlap = (
            np.convolve(matched, np.ones(rules.excerpt_words)).max()
            / rules.excerpt_words
        )
        is_leak = (
            has_part_match
            or max_excerpt_overlap >= rules.least_part_overlap
            or matched.mean() >= rules.least_overlap
        )
        return (matched.mean(), *part_overlaps) if is_leak else None
