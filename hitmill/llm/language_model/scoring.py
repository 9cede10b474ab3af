"""Score texts with a subword lattice, and with a word-count unigram model as a baseline.

The lattice is shipped to the executors with the UDF. The word counts grow with the corpus, so only the most
frequent words are shipped with it. The remaining words are looked up with a join, and texts are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hitmill.llm.language_model.lattice import Lattice
from hitmill.llm.language_model.vocabulary import Vocabulary
from hitmill.llm.spellings import WordVocabulary
from hitmill.llm.texts import whole_text
from hitmill.operators.skew import SkewedTable
from hitmill.storage.scratch import materialize

# Additive smoothing, applied to every token and to one extra token that represents all unknown words.
_SMOOTHING = 0.5

# Longer words are never shipped with the UDF, so capping the number of common words also bounds their total size.
_MAX_COMMON_WORD_BYTES = 64

_EMPTY_COUNTS = pa.table(
    {"word": pa.array([], pa.string()), "count": pa.array([], pa.int64())}
)

# `gain` is the sum of the log10 probability ratios of the known words relative to an unknown word.
_SUMS = {
    "score": pa.float64(),
    "words": pa.int64(),
    "known": pa.int64(),
    "gain": pa.float64(),
}
_TEXT_STATS_TYPE = pa.struct(_SUMS | {"rare": pa.list_(pa.string())})


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A weighted vocabulary, the materialized `count` of every `word` in a corpus, and the corpus totals.

    Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end-of-text token.
    """

    vocabulary: Vocabulary
    word_counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int

    def log10_probability(self, text: Column | str) -> Column:
        """Return only the `score` column. It needs no shuffle, so it works in any `select` or streaming query."""
        return self._reading(text, _EMPTY_COUNTS)["score"]

    def score(self, docs: DataFrame, common_words: int = 200_000) -> DataFrame:
        """Compute the likelihood of the full text for each row of `doc_id` and `text`.

        `score` is the log10 of the probability summed over all segmentations, and `perplexity` is the inverse
        of that probability per token. `base_score` is the log10 probability under the smoothed whole-word counts.
        `n_known` of the `n_tokens` occur among the `train_tokens`. `common_words` only affects the query plan.

        A null or blank text has only the end-of-text token. Duplicate rows and ids, including null ids, each get
        their own result. Other columns are ignored, and empty input produces empty output.
        """
        count = F.col("count")
        short_words = self.word_counts.where(
            F.octet_length("word") <= _MAX_COMMON_WORD_BYTES
        )
        common_counts = short_words.where(
            count >= self._least_common_count(short_words, common_words)
        ).toArrow()
        stats = docs.select(
            "doc_id", self._reading("text", common_counts).alias("reading")
        )
        stats = materialize(
            stats.select(
                F.monotonically_increasing_id().alias("row"), "doc_id", "reading.*"
            ),
            "readings",
        )

        rare_counts = SkewedTable(
            stats.select("row", F.explode("rare").alias("word")), ["word"]
        ).join(self.word_counts)
        rare_aggs = F.count("*").alias("rare_known"), F.sum(
            F.log10(1 + count / _SMOOTHING)
        ).alias("rare_gain")
        joined = stats.drop("rare").join(
            rare_counts.groupBy("row").agg(*rare_aggs), "row", "left"
        )
        n_tokens = F.col("words") + 1
        unknown_log_prob = math.log10(
            _SMOOTHING / (self.tokens + _SMOOTHING * (self.distinct_tokens + 1))
        )
        gain = (
            F.col("gain") + F.col("rare_gain") + math.log10(1 + self.texts / _SMOOTHING)
        )
        return joined.fillna(0, ["rare_known", "rare_gain"]).select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (F.col("known") + F.col("rare_known") + min(self.texts, 1)).alias(
                "n_known"
            ),
            F.lit(self.tokens).cast("bigint").alias("train_tokens"),
            (n_tokens * unknown_log_prob + gain).alias("base_score"),
            "score",
            F.pow(10, -F.col("score") / n_tokens).alias("perplexity"),
        )

    @staticmethod
    def _least_common_count(words: DataFrame, max_words: int) -> int:
        """Return the lowest power-of-two count reached by at most `max_words` words. Unlike top-k, it needs no sort."""
        histogram = dict(words.groupBy(F.length(F.bin("count"))).count().collect())
        return next(
            1 << exp
            for exp in range(63)
            if sum(n for bits, n in histogram.items() if bits > exp) <= max_words
        )

    def _reading(self, text: Column | str, common_counts: pa.Table) -> Column:
        lattice, common_counts = (
            Lattice(self.vocabulary),
            common_counts.combine_chunks(),
        )

        @F.arrow_udf(from_arrow_type(_TEXT_STATS_TYPE))
        def compute_text_stats(texts: pa.Array) -> pa.Array:
            return _read(lattice, common_counts, texts)

        return compute_text_stats(whole_text(text))


def _read(lattice: Lattice, common_counts: pa.Table, texts: pa.Array) -> pa.Array:
    words = WordVocabulary.of(pc.ascii_lower(texts.cast(pa.string())))
    score = (
        words.sums(lattice.log_probabilities(words.distinct)) + lattice.log_end
    ) / math.log(10)
    counts = (
        common_counts["count"]
        .take(pc.index_in(words.distinct, common_counts["word"]))
        .fill_null(0)
        .to_numpy()
    )
    rare_words = words.select((counts == 0)[words.numbers])
    gain = words.sums(np.log10(1 + counts / _SMOOTHING))
    arrays = [
        score,
        words.counts,
        words.counts - rare_words.value_lengths().to_numpy(),
        gain,
        rare_words,
    ]
    return pa.StructArray.from_arrays(arrays, fields=[*_TEXT_STATS_TYPE])
