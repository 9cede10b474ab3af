"""Language model scoring: the probability of a text, marginalized over all subword segmentations."""

from hitmill.llm.language_model.scoring import LanguageModel
from hitmill.llm.language_model.training import (
    LanguageModelTraining,
    fit_language_model,
)
from hitmill.llm.language_model.vocabulary import Vocabulary

__all__ = ["LanguageModel", "LanguageModelTraining", "Vocabulary", "fit_language_model"]
