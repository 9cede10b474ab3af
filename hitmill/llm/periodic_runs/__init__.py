"""Detect periodic runs (consecutive repetitions of a word sequence) using maximal pairs in a suffix array."""

from hitmill.llm.periodic_runs.detection import periodic_runs
from hitmill.llm.periodic_runs.maximal_pairs import RunRule

__all__ = ["RunRule", "periodic_runs"]
