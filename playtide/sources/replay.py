"""Replay an archived table as a stream, in its original arrival order.

`order_column` must increase with arrival order, such as a timestamp or a serial id.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.runtime import estimated_bytes, collect_scalars, repartition_if_small
from playtide.sources.topics import FolderTopic

SplitPoints = Sequence[datetime | int]

# Each slice becomes one cached micro-batch, so slice size scales with the cluster. Splitting a
# complete archive into smaller batches has no further benefit.
SLICE_BYTES_PER_CORE = 128 * 2**20
MIN_SLICES = 2

# Tasks read whole row groups, so the default row group size would limit a slice's read parallelism.
ROW_GROUP_BYTES = 2 * 2**20


def compute_split_points(
    df: DataFrame, order_column: str, num_slices: int | None = None
) -> SplitPoints:
    """Return the `order_column` values that split the rows into slices of roughly equal size."""
    if num_slices is None:
        slice_bytes = (
            SLICE_BYTES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        )
        num_slices = max(estimated_bytes(df) // slice_bytes + 1, MIN_SLICES)
    if num_slices < 2:
        return []
    return (
        collect_scalars(
            df,
            F.percentile_approx(
                order_column,
                [n / num_slices for n in range(1, num_slices)],
                100 * num_slices,
            ),
        )[0]
        or []
    )


def slice_number(order_column: str, splits: SplitPoints, offset: int = 0) -> Column:
    """Compute each row's slice index by binary search. A row equal to a split point goes in the later slice."""
    if not splits:
        return F.lit(offset)
    mid = len(splits) // 2
    upper = slice_number(order_column, splits[mid + 1 :], offset + mid + 1)
    return F.when(
        F.col(order_column) < splits[mid],
        slice_number(order_column, splits[:mid], offset),
    ).otherwise(upper)


def publish_slices(
    df: DataFrame, order_column: str, splits: SplitPoints, topic: FolderTopic
) -> Iterator[int]:
    """Publish rows to a topic one slice at a time, yielding each slice's index once it is published.

    The archive is scanned only once, regardless of the number of slices.
    """
    with topic.staging_folder() as staging:
        sliced = repartition_if_small(df).withColumn(
            "slice", slice_number(order_column, splits)
        )
        sliced.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
            "slice"
        ).parquet(staging.path)
        for slice_index in range(len(splits) + 1):
            if (slice_folder := staging / f"slice={slice_index}").exists():
                topic.release(slice_folder)
            yield slice_index
