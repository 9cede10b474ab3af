"""Helpers for adding columns whose expressions are too expensive to evaluate more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, which would
    parse a line or match a user agent several times. A generator acts as a barrier to that optimization.
    """
    return df.select("*", F.inline(F.array(struct)))


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns` for new columns, but downstream filters reuse the values instead of recomputing them."""
    return with_struct_fields(
        df, F.struct(*(column.alias(name) for name, column in columns.items()))
    )
