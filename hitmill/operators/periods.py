"""A point-in-interval range join, implemented as a hash join instead of a nested loop join.

Each period is indexed in the finest of several grids in which it covers at most two cells, and each timestamp
probes its cell in every grid in use. A timestamp is therefore compared only with periods that are close to it
relative to their own length, whether they last microseconds or years and however densely they are packed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.operators.skew import join_lookup
from hitmill.storage.scratch import materialize

# Each grid is 2^4 times as coarse as the previous one, which corresponds to one hexadecimal digit.
_BITS_PER_GRID, _COARSEST_BITS = 4, 60


def join_periods(
    df: DataFrame, periods_df: DataFrame, time_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row to the narrow period rows with the same keys where `since` <= the integer `time_column` < `until`."""

    def cell_index(value: Column | str) -> Column:
        return F.call_function("shiftright", value, F.col("_grid"))

    inclusive_end = F.col("until") - 1
    grid = F.least(
        F.length(F.hex(inclusive_end - F.col("since"))) * _BITS_PER_GRID,
        F.lit(_COARSEST_BITS),
    )
    indexed_df = periods_df.filter(F.col("since") <= inclusive_end).withColumn(
        "_grid", grid
    )
    indexed_df = materialize(
        indexed_df.withColumn(
            "_cell",
            F.explode(F.sequence(cell_index("since"), cell_index(inclusive_end))),
        ),
        "periods",
    )
    grids = F.lit(sorted(indexed_df.agg(F.collect_set("_grid")).first()[0]) or [0])
    probes_df = df.withColumn("_grid", F.explode(grids)).withColumn(
        "_cell", cell_index(time_column)
    )
    candidates_df = join_lookup(probes_df, indexed_df, [*keys, "_grid", "_cell"])
    return candidates_df.filter(
        F.col(time_column).between(F.col("since"), inclusive_end)
    ).drop("_grid", "_cell", "since", "until")
