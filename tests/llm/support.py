"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

# Null and blank texts, null and duplicate IDs, a duplicate row, unusual characters, and two very long texts.
EDGE_CASE_ROWS = [
    (-5, None),
    (0, ""),
    (1, " \t\n\r\x0b\x0c"),
    (None, "a text without an id"),
    (2, "twice the same row"),
    (2, "twice the same row"),
    (2, "the same id again"),
    (3, "\x00 İß 🦊\u2028x\u00a0y \ufeff\U0010ffff"),
    (2**63 - 1, " ".join(f"w{n}" for n in range(150_000))),
    (4, "z" * 50_000),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score label digest node component kept count head row leaks inputs sketch payload partition is_head".split()


def make_documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame from row tuples, or from texts that are assigned IDs starting at 0."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows_with_ids, 2), schema
    )


def with_conflicting_columns(df):
    """Add a placeholder column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def make_edge_case_documents(spark):
    """Create a DataFrame of the edge-case rows with conflicting columns added."""
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


def apply_to_texts(spark, column_fn, texts):
    """Apply a column function to the texts and return the results in input order."""
    return [
        row[0]
        for row in make_documents(spark, texts).select(column_fn("text")).collect()
    ]


def generate_words(seed, count):
    """Generate synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 3, 4])))
        for _ in range(count)
    ]


def generate_sentences(seed, count):
    """Generate a text of `count` synthetic words with capitalization and punctuation."""
    words = generate_words(seed, count)
    clauses = (
        (" ".join(words[start : start + 4]), " ".join(words[start + 4 : start + 9]))
        for start in range(0, count, 9)
    )
    return " ".join(f"{first.capitalize()}, {second}." for first, second in clauses)
