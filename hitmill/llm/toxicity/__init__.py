"""Toxicity detection: fuzzy-match abusive terms against a lexicon, then use context to distinguish abuse from quotation."""

from hitmill.llm.toxicity.automaton import Term
from hitmill.llm.toxicity.scoring import Lexicon, ToxicityModel, drop_toxic
from hitmill.llm.toxicity.training import ToxicityTraining, fit_toxicity

__all__ = [
    "Lexicon",
    "Term",
    "ToxicityModel",
    "ToxicityTraining",
    "drop_toxic",
    "fit_toxicity",
]
