"""Tests for token ID parity with the reference tokenizer and for sequence packing round trips."""

import os
import random
import statistics
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hitmill.llm import queries
from hitmill.llm.packing import (
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_balanced,
    pack_documents,
)
from hitmill.llm.texts import use_small_batches
from hitmill.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_sentences,
)
from tests.support import (
    batch_strategy,
    text_strategy,
    get_explain_output,
    read_stored_rows,
)

PIECES = [
    " ",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    *"the word é × ' 's ll 12 . ! 🦊 中 <|endoftext|> \x00".split(" "),
]


def read_tokenizer_file(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    return Encoder(read_tokenizer_file(request.param), 300), Tokenizer.from_str(
        read_tokenizer_file(request.param)
    )


@given(batch_strategy(st.one_of(text_strategy(*PIECES), st.text()), 200))
def test_per_word_encoding_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts[3:]
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts)[3:])] == expected


def test_assigns_longest_piece_to_lowest_cost_sequence_with_capacity():
    config = PackingConfig(capacity=10, hidden_size=1, smallest_cut=1)
    assert pack_balanced([3, 16, 3, 4, 2, 2], config) == [
        [Piece(1, 0, 10)],
        [Piece(1, 10, 6), Piece(4, 0, 2), Piece(5, 0, 2)],
        [Piece(3, 0, 4), Piece(0, 0, 3), Piece(2, 0, 3)],
    ]
    assert pack_balanced([7, 7, 6], config) == [
        [Piece(0, 0, 7), Piece(2, 0, 3)],
        [Piece(1, 0, 7), Piece(2, 3, 3)],
    ]
    assert (
        len(pack_balanced([7, 7, 6], PackingConfig(capacity=10, smallest_cut=4))) == 3
    )


@given(batch_strategy(st.lists(st.integers(1, 50), max_size=30), 40))
def test_heap_based_packing_matches_linear_scan(pools):
    config = PackingConfig(capacity=20, hidden_size=2, smallest_cut=3)

    def pack_naive(lengths):
        pieces = [
            Piece(n, start, min(20, length - start))
            for n, length in enumerate(lengths)
            for start in range(0, length, 20)
        ]
        pending = [piece for piece in pieces if piece.length < 20]
        sequences = [[] for _ in range(0, sum(piece.length for piece in pending), 20)]
        costs = defaultdict(float)
        remaining = defaultdict(lambda: 20)
        while pending:
            pending.remove(
                piece := min(pending, key=lambda piece: (-piece.length, piece))
            )
            target = min(
                range(len(sequences)),
                key=lambda n: (-min(remaining[n], piece.length), costs[n]),
            )
            if remaining[target] < min(piece.length, 3):
                target = len(sequences)
                sequences = [*sequences, []]
            num_tokens = min(remaining[target], piece.length)
            pending += [
                Piece(
                    piece.document, piece.start + num_tokens, piece.length - num_tokens
                )
            ] * (num_tokens < piece.length)
            sequences[target].append(piece._replace(length=num_tokens))
            remaining[target], costs[target] = remaining[target] - num_tokens, costs[
                target
            ] + config.cost(num_tokens)
        return [[piece] for piece in pieces if piece.length == 20] + sequences

    assert [pack_balanced(lengths, config) for lengths in pools] == [
        *map(pack_naive, pools)
    ]


def test_balanced_packing_has_lower_cost_variance_than_length_sorted_packing():
    rng, config = random.Random(0), PackingConfig()
    lengths = [min(1 + int(rng.lognormvariate(5.5, 1)), 2047) for _ in range(4000)]
    balanced_costs = [
        sum(config.cost(piece.length) for piece in pieces)
        for pieces in pack_balanced(lengths, config)
    ]
    baseline_costs = np.bincount(
        (np.cumsum(sorted(lengths)) - 1) // 2048, [*map(config.cost, sorted(lengths))]
    )
    assert statistics.stdev(balanced_costs) < 0.6 * statistics.stdev(
        baseline_costs[:-1]
    )
    assert sum(lengths) > 0.995 * 2048 * len(balanced_costs)


def assert_gapless(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_packs_each_sample_token_exactly_once_with_minimal_padding(
    spark, sample_dir, ids_of
):
    stored_rows = read_stored_rows(sample_dir(0.01), "documents")
    expected = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4") for row in stored_rows
    }
    packed_df = queries.packed_sequences(spark, sample_dir(0.01))
    pieces = packed_df.collect()
    token_counts = defaultdict(int)
    for piece in sorted(pieces):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert assert_gapless(pieces, 2048) > 0.995
    assert "Exchange" not in get_explain_output(packed_df)


def test_packs_edge_case_rows_across_pools_without_losing_tokens(spark, ids_of):
    packed_df = pack_documents(
        make_edge_case_documents(spark),
        packing=PackingConfig(capacity=512, pool_bytes=64),
    ).cache()
    assert_gapless(packed_df.drop("ids").collect(), 512)
    sequences = assemble_sequences(packed_df).collect()
    assert Counter(n for row in sequences for n in row.ids) == Counter(
        n for _, text in EDGE_CASE_ROWS for n in ids_of(text)
    )
    assert [row.ids for row in packed_df.filter("doc_id IN (-5, 0)").collect()] == [
        [1],
        [1],
    ]
    assert pack_documents(make_documents(spark, [])).collect() == []


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n, generate_sentences(n, 20 + n % 3)) for n in range(200)]
    input_dfs = (
        make_documents(spark, ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    packed_dfs = (
        pack_documents(df, packing=PackingConfig(pool_bytes=4000)) for df in input_dfs
    )
    first, second = (df.collect() for df in packed_dfs)
    assert first == second


def test_use_small_batches_limits_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(0, 100, 1, 1).selectExpr("repeat('x', 100000 + id) AS text")
    use_small_batches(spark)
    assert (
        max(
            row.bytes
            for row in texts_df.mapInArrow(get_batch_sizes, "bytes bigint").collect()
        )
        < 3 << 20
    )
