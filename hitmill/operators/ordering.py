"""Ordered window functions over groups that may be too large for one task.

A regular window sorts each group in a single task. Here each group is split into consecutive *slices*.
The window is evaluated within each slice, and the *carry* that a slice needs from the others (a sum, a
neighbouring row) is computed from one summary row per slice and joined back.
"""

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hitmill.operators.skew import HotKeys, get_split_count
from hitmill.storage.scratch import materialize

_SLICE_COLUMN = "_slice"


class WindowScan(NamedTuple):
    """A window function decomposed into a per-slice step and a cross-slice step.

    `within` evaluates the function over a slice's rows. `summary` aggregates a slice, given each row's
    sort key. `across` computes each slice's carry from the summaries of its group, and
    `combine` merges the result of `within` with that carry.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the cumulative sum of a non-null value, up to and including the current row."""
    return WindowScan(
        within=lambda row_window: F.sum(value).over(_cumulative_frame(row_window, 0)),
        summary=lambda _: F.sum(value),
        across=lambda slice_sum, slice_window: F.sum(slice_sum).over(
            _cumulative_frame(slice_window, -1)
        ),
        combine=lambda partial, carry: partial + F.coalesce(carry, F.lit(0)),
    )


def running_xor(value: Column) -> WindowScan:
    """Build a scan for the cumulative XOR of a non-null integer, up to and including the current row."""
    return WindowScan(
        within=lambda row_window: F.bit_xor(value).over(
            _cumulative_frame(row_window, 0)
        ),
        summary=lambda _: F.bit_xor(value),
        across=lambda slice_xor, slice_window: F.bit_xor(slice_xor).over(
            _cumulative_frame(slice_window, -1)
        ),
        combine=lambda partial, carry: partial.bitwiseXOR(F.coalesce(carry, F.lit(0))),
    )


def group_sum(value: Column) -> WindowScan:
    """Build a scan for the sum of a non-null value over the whole group."""
    return WindowScan(
        within=lambda row_window: F.sum(value).over(
            _cumulative_frame(row_window, Window.unboundedFollowing)
        ),
        summary=lambda _: F.sum(value),
        across=lambda slice_sum, slice_window: F.sum(slice_sum).over(
            _cumulative_frame(slice_window, Window.unboundedFollowing)
        ),
        combine=lambda partial, total: F.coalesce(total, partial),
    )


def last_non_null(value: Column) -> WindowScan:
    """Build a scan for the last non-null value at or before the current row (forward fill)."""
    return WindowScan(
        within=lambda row_window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(row_window, 0)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda slice_last, slice_window: F.last(
            slice_last, ignorenulls=True
        ).over(_cumulative_frame(slice_window, -1)),
    )


def lag_value(value: Column) -> WindowScan:
    """Build a scan for the previous row's value, which must be non-null. The group's first row gets null."""
    return WindowScan(
        within=F.lag(value).over,
        summary=lambda sort_key: F.max_by(value, sort_key),
        across=lambda slice_last, slice_window: F.lag(slice_last).over(slice_window),
    )


def lead_value(value: Column) -> WindowScan:
    """Build a scan for the next row's value, which must be non-null. The group's last row gets null."""
    return WindowScan(
        within=F.lead(value).over,
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda slice_first, slice_window: F.lead(slice_first).over(slice_window),
    )


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`, which must be unique within a group.

    Use one of the factory methods, which differ in how they slice the groups. A row without a slice
    belongs to a group that is small enough not to be split.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slice_column: str | None = None

    @classmethod
    def sliced_by(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_column: str
    ) -> Self:
        """Slice by a column that increases with the sort order and has bounded rows per value. Keys must not be null."""
        return cls(df, keys, order, slice_column)

    @classmethod
    def in_ranges(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Range partition all groups into equal-sized slices, regardless of how the sort key is distributed."""
        partitioned_df = df.repartitionByRange(
            get_split_count(df.sparkSession), *keys, *order
        )
        # Range boundaries come from a sample, so materialize the slices to keep them consistent for every consumer.
        sliced_df = materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id()), "slices"
        )
        return cls(sliced_df, keys, order, _SLICE_COLUMN)

    @classmethod
    def with_hot_groups_split(
        cls, df: DataFrame, hot_keys: HotKeys, order: Sequence[str]
    ) -> Self:
        """Range partition only the groups with hot keys. All others cost no more than with a regular window."""
        if not hot_keys:
            return cls(df, hot_keys.keys, order)
        hot_groups = cls.in_ranges(df.filter(hot_keys.is_hot()), hot_keys.keys, order)
        return replace(
            hot_groups,
            sliced=df.filter(~hot_keys.is_hot()).unionByName(
                hot_groups.sliced, allowMissingColumns=True
            ),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop(_SLICE_COLUMN)

    def with_columns(self, **scans: WindowScan) -> Self:
        """Add one column per scan, all in a single pass."""
        partition_keys = (
            [*self.keys, self.slice_column] if self.slice_column else self.keys
        )
        row_window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        partials = {name: scan.within(row_window) for name, scan in scans.items()}
        if self.slice_column is None:
            return replace(self, sliced=self.sliced.withColumns(partials))
        combined = {
            name: scan.combine(partials[name], F.col("_carry")[name])
            for name, scan in scans.items()
        }
        return replace(
            self,
            sliced=self._with_carry(scans, partition_keys)
            .withColumns(combined)
            .drop("_carry"),
        )

    def _with_carry(
        self, scans: dict[str, WindowScan], partition_keys: list[str]
    ) -> DataFrame:
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        summaries_df = (
            self.sliced.filter(F.col(self.slice_column).isNotNull())
            .groupBy(*partition_keys)
            .agg(*(scan.summary(sort_key).alias(name) for name, scan in scans.items()))
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(self.slice_column)
        carry = F.struct(
            *(
                scan.across(F.col(name), slice_window).alias(name)
                for name, scan in scans.items()
            )
        )
        if self.slice_column != _SLICE_COLUMN:
            # This join already produces the partitioning that the window requires.
            return self.sliced.join(
                summaries_df.select(*partition_keys, carry.alias("_carry")),
                partition_keys,
            )
        # Only groups that cross a range boundary need a carry, so there are at most two rows per range.
        crosses_boundary = F.count("*").over(Window.partitionBy(*self.keys)) > 1
        carries_df = summaries_df.select(
            F.struct(*partition_keys).alias("_of"),
            carry.alias("_carry"),
            crosses_boundary.alias("_crosses"),
        )
        same_slice = functools.reduce(
            operator.and_,
            (F.col(c).eqNullSafe(F.col("_of")[c]) for c in partition_keys),
        )
        return self.sliced.join(
            F.broadcast(carries_df.filter("_crosses")), same_slice, "left"
        ).drop("_of", "_crosses")
