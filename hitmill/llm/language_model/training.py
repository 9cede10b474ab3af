"""Fit a language model to a corpus by computing exact word counts and expected subword piece counts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.language_model.lattice import Lattice
from hitmill.llm.language_model.scoring import LanguageModel
from hitmill.llm.language_model.vocabulary import Vocabulary
from hitmill.llm.spellings import WordVocabulary
from hitmill.llm.texts import use_small_batches, whole_text
from hitmill.storage.scratch import materialize

# The end-of-text token is counted like a word. The empty string cannot collide with a real word.
_END = ""

# Each task pre-aggregates and flushes its buffered counts once they exceed this many bytes.
_MAX_BUFFER_BYTES = 16 << 20

# Distinct words are small but expensive to process, so partitions are sized by row count rather than bytes.
_WORDS_PER_TASK = 200_000


@dataclass(frozen=True)
class LanguageModelTraining:
    """Settings for adapting a vocabulary's scores to the corpus. The set of pieces never changes."""

    # Number of expectation-maximization (EM) iterations. With 0, the vocabulary is used unchanged.
    rounds: int = 2
    # Weight of the vocabulary's original scores, as a pseudo-count of corpus pieces.
    prior_pieces: float = 10_000.0


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    training: LanguageModelTraining = LanguageModelTraining(),
) -> LanguageModel:
    """Fit a model on the full `text` of every row, read once. The vocabulary defaults to `Vocabulary.load()`.

    Null texts are treated as empty, duplicate rows are counted again, and other columns are ignored.
    With empty input, the vocabulary keeps its original scores and all words are unknown.
    """
    use_small_batches(docs.sparkSession)
    partial_counts = docs.select(whole_text("text")).mapInArrow(
        _count_tokens, "word string, count bigint"
    )
    tokens = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    is_end = F.col("word") == _END
    count = F.col("count")
    n_tokens, n_distinct, n_texts = (
        tokens.agg(F.sum(count), F.count("*"), F.sum(F.when(is_end, count)))
        .fillna(0)
        .first()
    )
    word_counts = tokens.filter(~is_end)

    fitted = prior = vocabulary or Vocabulary.load()
    n_partitions = max(
        n_distinct // _WORDS_PER_TASK, docs.sparkSession.sparkContext.defaultParallelism
    )
    for _ in range(training.rounds):
        expected_counts = np.append(
            _compute_expected_counts(
                word_counts.repartition(n_partitions, "word"), fitted
            ),
            n_texts,
        )
        weights = expected_counts + training.prior_pieces * prior.chances
        fitted = replace(prior, chances=weights / weights.sum())
    return LanguageModel(fitted, word_counts, n_texts, n_tokens, n_distinct)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            sums.select(["word", "count_sum"])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    buffer = []
    for batch in batches:
        words = WordVocabulary.of(pc.ascii_lower(batch[0]))
        tokens = pa.concat_arrays(
            [words.distinct, pa.array([_END], words.distinct.type)]
        )
        buffer.append(
            pa.table(
                {
                    "word": tokens,
                    "count": np.append(np.bincount(words.numbers), len(batch)),
                }
            )
        )
        if sum(table.nbytes for table in buffer) > _MAX_BUFFER_BYTES:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Sum `Lattice.expected_uses` over all words. Only one total per piece is collected to the driver."""
    lattice = Lattice(vocabulary)
    expected_counts = np.zeros(len(vocabulary.pieces))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.atleast_1d(
            sum(
                (
                    lattice.expected_uses(batch[0], batch[1].to_numpy())
                    for batch in batches
                ),
                0.0,
            )
        )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    sums = (
        word_counts.mapInArrow(sum_partition, "piece bigint, uses double")
        .groupBy("piece")
        .agg(F.sum("uses"))
        .toArrow()
    )
    expected_counts[sums[0].to_numpy()] = sums[1].to_numpy()
    return expected_counts
