"""Text repair, case folding and fingerprints."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitmill.functions.values import is_full_match


def repair_escapes(line: Column) -> Column:
    r"""Convert the web server's `\xHH` byte escapes to valid JSON escapes. Each byte becomes one code point."""
    # Checking for a backslash is far cheaper than replacing, and most lines contain no escapes.
    return F.when(
        line.contains("\\"), F.replace(line, F.lit("\\x"), F.lit("\\u00"))
    ).otherwise(line)


def reassembled_utf8(text: Column) -> Column:
    """Re-decode non-ASCII UTF-8 text that was read as Latin-1. Return null for any other value."""
    is_non_ascii_latin1 = is_full_match(text, r"[\x00-\x7F]*+[\x80-\xFF][\x00-\xFF]*+")
    return F.when(
        is_non_ascii_latin1,
        F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string")),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: Column, length: int) -> Column:
    """Return the distinct character n-grams of the text, each `length` code points long."""
    # The first lookahead prevents an n-gram from starting in the middle of a surrogate pair.
    return F.array_distinct(
        F.regexp_extract_all(
            text, F.lit(rf"(?s)(?![\uDC00-\uDFFF])(?=(.{{{length}}}))"), 1
        )
    )


def composite_key(*values: Column | str) -> Column:
    """Build a string key that is equal for two rows if and only if all the values are null-safe equal."""
    return F.to_json(F.array(*values))


def fingerprint(text: Column) -> Column:
    """Return a 16-byte hash to use in place of the text in shuffles and stored state.

    The hash is a truncated SHA-256, so collisions are unlikely even among trillions of values.
    """
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))
