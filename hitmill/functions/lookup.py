"""Hash tables embedded in the query plan as a single literal.

Spark map lookups are linear scans. Here the keys are bucketed into an array of small maps, so the
lookup time and the number of plan nodes are independent of the number of keys.
"""

import json
import zlib
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


class LiteralLookupTable:
    """Lookup table from string keys to JSON-serializable values of a single SQL type."""

    def __init__(self, values: Mapping[str, object], value_type: str):
        buckets = [{} for _ in range(len(values) + 1)]
        for key, value in values.items():
            buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
        self._size = len(buckets)
        self._json = json.dumps(buckets)
        self._type = f"array<map<string, {value_type}>>"

    def __getitem__(self, key: Column) -> Column:
        """Return the value for a key, or null if the key is missing."""
        buckets = F.from_json(F.lit(self._json), self._type, {"mode": "FAILFAST"})
        return F.get(buckets, (F.crc32(key) % self._size).cast("int"))[key]
