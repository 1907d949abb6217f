"""Skew-resistant running totals, lag and lead over groups of any size.

A plain window sorts a whole group in one task, which fails when one content item or user has a
third of the rows. This module range-partitions large groups into chunks at sampled split points.
Each chunk gets its own window, and one summary row per chunk carries values across the boundaries.
Sampling only affects load balancing: the result is exact for any split points.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playtide.runtime import get_shuffle_partitions

RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 16
MIN_STRETCH_ROWS = 1000

# Maps each group's hash to the sort keys at which the group is split.
RangeBoundaries = dict[int, list[list[int]]]


@dataclass(frozen=True)
class RunningTotal:
    """The cumulative sum of a value within the group, including the current row."""

    value: Column

    def within(self, chunk_window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            chunk_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, position: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def completed(self, local_value: Column, carry: Column) -> Column:
        return F.coalesce(local_value + carry, local_value, carry)


@dataclass(frozen=True)
class LagNonNull:
    """The last non-null value before the current row."""

    value: Column

    def within(self, chunk_window: WindowSpec) -> Column:
        return self.carried(self.value, chunk_window)

    def summary(self, position: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), position))

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.last(summary, ignorenulls=True).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def completed(self, local_value: Column, carry: Column) -> Column:
        return F.coalesce(local_value, carry)


@dataclass(frozen=True)
class Lead:
    """The value from the next row. Nullable values must be wrapped in a struct."""

    value: Column

    def within(self, chunk_window: WindowSpec) -> Column:
        return self.carried(self.value, chunk_window)

    def summary(self, position: Column) -> Column:
        return F.min_by(self.value, position)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lead(summary).over(summary_window)

    def completed(self, local_value: Column, carry: Column) -> Column:
        return F.coalesce(local_value, carry)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningTotal | LagNonNull | Lead,
) -> DataFrame:
    """Add one window column per measure, partitioned by `keys` and sorted ascending by `order_by`.

    Key and order columns must not be null. Order columns must be integers or timestamps that together
    are unique within a group. Without keys, the whole table is one group. The input is read more
    than once, so materialize it first if it is expensive to compute.
    """
    dtypes = dict(df.dtypes)
    position = F.array(
        *(
            F.unix_micros(c) if dtypes[c] == "timestamp" else F.col(c).cast("bigint")
            for c in order_by
        )
    )
    # Without keys, use an expression that is always 0. A literal would prevent Spark from using a hash join.
    group_hash = F.xxhash64(*keys) if keys else position[0].bitwiseAND(0)
    split_points = _sample_split_points(df.select(group_hash, position))
    if not split_points:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: measure.within(group_window) for name, measure in measures.items()}
        )

    chunked = _with_chunk_index(df, group_hash, position, split_points)
    summary_window = Window.partitionBy("_long_group", *keys).orderBy("_stretch")
    carry_values = (
        chunked.filter(F.col("_long_group").isNotNull())
        .groupBy("_long_group", *keys, "_stretch")
        .agg(
            *(
                measure.summary(position).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            *keys,
            "_stretch",
            *(
                measure.carried(F.col(name), summary_window).alias(f"_carried_{name}")
                for name, measure in measures.items()
            ),
        )
    )
    chunk_window = Window.partitionBy(*keys, "_stretch").orderBy(*order_by)
    # Split points and carry values have about one entry per chunk, so the partition count bounds both broadcasts.
    return (
        chunked.withColumns(
            {name: measure.within(chunk_window) for name, measure in measures.items()}
        )
        .join(F.broadcast(carry_values), [*keys, "_stretch"], "left")
        .select(
            *df.columns,
            *(
                m.completed(F.col(name), F.col(f"_carried_{name}")).alias(name)
                for name, m in measures.items()
            ),
        )
    )


def _sample_split_points(positions: DataFrame) -> RangeBoundaries:
    """Sample ascending split points for each group that is larger than one chunk."""
    rows_per_chunk = positions.count() // (
        RANGES_PER_TASK * get_shuffle_partitions(positions.sparkSession)
    )
    fraction = min(1.0, SAMPLES_PER_RANGE / max(rows_per_chunk, MIN_STRETCH_ROWS))
    samples_by_group = defaultdict(list)
    for group_hash, position in positions.sample(fraction, seed=0).collect():
        samples_by_group[group_hash].append(position)
    return {
        group_hash: sorted(sample)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
        for group_hash, sample in samples_by_group.items()
        if len(sample) > SAMPLES_PER_RANGE
    }


def _with_chunk_index(
    df: DataFrame, group_hash: Column, position: Column, split_points: RangeBoundaries
) -> DataFrame:
    """Add `_long_group` (the group hash, null for unsplit groups) and `_stretch` (the 0-based chunk index)."""
    boundaries = df.sparkSession.createDataFrame(
        pa.table(
            {"_long_group": list(split_points), "_cuts": list(split_points.values())}
        )
    )
    indexed = df.join(
        F.broadcast(boundaries), group_hash == F.col("_long_group"), "left"
    )
    indexed = indexed.withColumns({"_position": position, "_stretch": F.lit(0)})
    # Unroll the binary search so that it compiles into the join's loop and split points aren't copied per row.
    for power in reversed(range(max(map(len, split_points.values())).bit_length())):
        next_index = f"_stretch + {2**power}"
        step = F.expr(
            f"if(get(_cuts, {next_index} - 1) <= _position, {next_index}, _stretch)"
        )
        indexed = indexed.withColumn("_stretch", step)
    # The explode stops the optimizer from inlining the steps into each other, which takes exponential time.
    return indexed.drop("_cuts", "_position").withColumn(
        "_stretch", F.explode(F.array("_stretch"))
    )
