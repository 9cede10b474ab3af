"""Near-duplicate detection with a MinHash LSH forest."""

from hitmill.llm.near_duplicates.groups import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from hitmill.llm.near_duplicates.minhash import Resemblance

__all__ = ["Resemblance", "drop_near_duplicates", "near_duplicate_groups"]
