"""Match client IP addresses against excluded networks.

A join on `address between low and high` alone would be a nested loop join. The CIDR blocks are therefore
flattened into disjoint ranges and hash joined on an address prefix: a long prefix for narrow
blocks, a short one for wide blocks. Either way, each address is compared with only a few ranges.
"""

import functools
import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hitmill.functions.blocks import (
    PREFIX_DIGITS,
    split_network_by_prefix,
    build_disjoint_ranges,
)
from hitmill.functions.matching import RulePatterns, empty_rule_ids
from hitmill.operators.skew import broadcast_if_small
from hitmill.storage.scratch import materialize

logger = logging.getLogger(__name__)

_JOIN_KEY_FIELDS = {"scope": pa.int64(), "width": pa.string(), "prefix": pa.string()}
_SEGMENT_SCHEMA = pa.schema(
    _JOIN_KEY_FIELDS | {"low": pa.string(), "high": pa.string(), "rule_id": pa.int64()}
)
_RANGE_SCHEMA = pa.schema(
    _JOIN_KEY_FIELDS
    | {"low": pa.string(), "high": pa.string(), "rules": pa.list_(pa.int64())}
)

_INVALID = "invalid"


@dataclass(frozen=True, eq=False)
class NetworkRanges:
    """Address rules as a table of IP ranges, with the row count per width. Falsy if there are no ranges."""

    ranges: pa.Table | DataFrame
    sizes: Mapping[str, int]

    @classmethod
    @functools.lru_cache(maxsize=8)
    def from_patterns(cls, patterns: RulePatterns) -> Self:
        """Build the ranges for a small rule list on the driver, without running a Spark job."""
        segments_by_prefix = defaultdict(list)
        for segment in (
            segment for rule in patterns for segment in split_network_by_prefix(*rule)
        ):
            segments_by_prefix[segment["width"], segment["prefix"]].append(
                segment | {"scope": 0}
            )
        rows = [
            segments[0] | ip_range
            for segments in segments_by_prefix.values()
            for ip_range in build_disjoint_ranges(segments)
        ]
        widths = [row["width"] for row in rows]
        return cls(
            pa.Table.from_pylist(rows, _RANGE_SCHEMA),
            {width: widths.count(width) for width in sorted(set(widths))},
        )

    @classmethod
    def from_table(cls, rules_df: DataFrame, scope: str | None = None) -> Self:
        """Build the ranges from a DataFrame of any size with `rule_id` and `pattern`, per value of the `scope` column."""

        def split_into_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                segments = [
                    segment | {"scope": rule["scope"]}
                    for rule in batch.to_pylist()
                    for segment in [
                        *split_network_by_prefix(rule["rule_id"], rule["pattern"])
                    ]
                    or [{"width": _INVALID}]
                ]
                yield pa.RecordBatch.from_pylist(segments, _SEGMENT_SCHEMA)

        def flatten_segments(prefix_group: pa.Table) -> pa.Table:
            segments = prefix_group.to_pylist()
            return pa.Table.from_pylist(
                [
                    segments[0] | ip_range
                    for ip_range in build_disjoint_ranges(segments)
                ],
                _RANGE_SCHEMA,
            )

        scoped_df = rules_df.select(
            (F.col(scope) if scope else F.lit(0)).alias("scope"), "rule_id", "pattern"
        )
        segments_df = materialize(
            scoped_df.mapInArrow(
                split_into_segments, from_arrow_schema(_SEGMENT_SCHEMA)
            ),
            "network-pieces",
        )
        segment_counts = dict(sorted(segments_df.groupBy("width").count().collect()))
        if invalid_count := segment_counts.pop(_INVALID, 0):
            logger.warning("Ignoring %d invalid address rules", invalid_count)
        grouped = segments_df.where(F.col("width") != _INVALID).groupBy(
            *_JOIN_KEY_FIELDS
        )
        ranges_df = materialize(
            grouped.applyInArrow(flatten_segments, from_arrow_schema(_RANGE_SCHEMA)),
            "network-ranges",
        )
        # Upper bound on the row count: each segment starts at most one range and ends at most one.
        return cls(
            ranges_df, {width: 2 * count for width, count in segment_counts.items()}
        )

    def __bool__(self) -> bool:
        return bool(self.sizes)


def with_network_rules(
    df: DataFrame, networks: NetworkRanges, scope: Column | int = 0
) -> DataFrame:
    """Add `network_rules`, the ids of the rules in the row's `scope` whose CIDR block contains the `address` key."""
    address = F.col("address")
    rule_columns = [f"_{width}_rules" for width in networks.sizes]
    for (width, row_count), rule_column in zip(
        networks.sizes.items(), rule_columns, strict=True
    ):
        ranges_df = _load_ranges_for_width(
            df.sparkSession, networks.ranges, width
        ).drop("width")
        ranges_df = ranges_df.toDF("_scope", "_prefix", "_low", "_high", rule_column)
        prefix_length = 1 + F.when(
            address.startswith("4"), PREFIX_DIGITS[width][4]
        ).otherwise(PREFIX_DIGITS[width][6])
        same_prefix = (F.col("_scope") == scope) & (
            F.left(address, prefix_length) == F.col("_prefix")
        )
        join_condition = same_prefix & address.between(F.col("_low"), F.col("_high"))
        df = df.join(
            broadcast_if_small(ranges_df, row_count), join_condition, "left"
        ).drop("_scope", "_prefix", "_low", "_high")
    rule_ids = F.concat(
        empty_rule_ids(),
        *(F.coalesce(rule_column, empty_rule_ids()) for rule_column in rule_columns),
    )
    return df.withColumn("network_rules", rule_ids).drop(*rule_columns)


def _load_ranges_for_width(
    spark: SparkSession, ranges: pa.Table | DataFrame, width: str
) -> DataFrame:
    if isinstance(ranges, DataFrame):
        return ranges.where(F.col("width") == width)
    return spark.createDataFrame(ranges.filter(pc.field("width") == width))
