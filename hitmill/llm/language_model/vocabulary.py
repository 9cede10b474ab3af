"""Load an existing subword vocabulary as a unigram language model."""

import os
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import sentencepiece

DEFAULT_FILE = "piece_bpe_32k.model"

# SentencePiece's marker for the space before a word.
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"

# Vocabularies have no end-of-text score, so assume one end per thousand pieces until fitted to a corpus.
_END_PROBABILITY = 0.001

# Rank offset in the Zipf-Mandelbrot law.
_RANK_SHIFT = 2.7


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Subword pieces as UTF-8 bytes, with their probabilities.

    `chances` holds the probability of each piece followed by that of the end-of-text token, and sums to 1.
    A text is modelled as pieces sampled until the end-of-text token is drawn. Every word starts with one space.
    """

    pieces: tuple[bytes, ...]
    chances: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a SentencePiece model. The path defaults to `DEFAULT_FILE` in the `TOKENIZER_DIR` directory.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank
        the pieces by frequency, so they are converted to probabilities using Zipf's law.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(piece_ids))
        if np.all(scores == scores.round()):
            ranks = 1 + np.sort(-scores).searchsorted(-scores)
            scores = -np.log(ranks + _RANK_SHIFT)
        pieces = (
            piece.replace(_WORD_START, " ") for piece in model.id_to_piece(piece_ids)
        )
        return cls.from_scores(zip(pieces, scores, strict=True))

    @classmethod
    def from_scores(cls, scored_pieces: Iterable[tuple[str, float]]) -> Self:
        """Build a vocabulary from pieces and their natural log probabilities.

        Texts are scored with A-Z lowercased, so pieces that differ only in ASCII case are merged and their
        probabilities summed. Pieces that span whitespace are dropped. Every byte is added as a fallback piece,
        at least as likely as the rarest piece, so any text can be encoded.
        """
        weights = defaultdict(float)
        for piece, score in scored_pieces:
            normalized = piece.encode().lower()
            if normalized == b" " or normalized.split() == [
                normalized.removeprefix(b" ")
            ]:
                weights[normalized] += np.exp(score)
        byte_fallback = {
            bytes([byte]): min(weights.values(), default=1.0) for byte in range(256)
        }
        pieces, probs = zip(*sorted((byte_fallback | weights).items()), strict=True)
        return cls(
            pieces,
            np.append(
                np.array(probs) * (1 - _END_PROBABILITY) / sum(probs), _END_PROBABILITY
            ),
        )
