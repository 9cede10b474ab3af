"""Encode the Accept header for hits and extract its preferred media type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmill.functions.text import ascii_lower

# The tracker decodes a plus sign as a space, so it is percent-encoded in hits.
ESCAPED_PLUS = "%2b"


def format_accept_dimension(accept: Column) -> Column:
    """Format the header as a hit's first custom dimension. Null becomes an empty string."""
    return F.replace(F.coalesce(accept, F.lit("")), F.lit("+"), F.lit(ESCAPED_PLUS))


def preferred_media_type(dimension: Column) -> Column:
    """Return the media type with the highest q-value in a stored Accept header, or null if none. Ties go to the first."""
    header = ascii_lower(F.replace(dimension, F.lit(ESCAPED_PLUS), F.lit("+")))
    entries = F.transform(F.split(header, ","), _parse_accept_entry)
    acceptable = F.filter(
        entries, lambda entry: (entry["weight"] > 0) & entry["type"].contains("/")
    )
    return F.array_max(acceptable)["type"]


def _parse_accept_entry(entry: Column, place: Column) -> Column:
    """Parse the header entry at index `place` into a struct that sorts by preference."""
    weight = F.regexp_extract(
        entry, r"(?s)\A(?>.*?; *q=)([0-9]+(?:\.[0-9]+)?) *(?:;|\z)", 1
    )
    return F.struct(
        F.when(weight == "", 1.0).otherwise(weight.try_cast("double")).alias("weight"),
        (-place).alias("earliness"),
        F.trim(F.substring_index(entry, ";", 1)).alias("type"),
    )
