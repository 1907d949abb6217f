"""Track stream progress by broker timestamp to determine when state can expire."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.functions.clock import MINUTE
from playtide.storage.table import Table


class TopicClock:
    """Tracks a low watermark: the latest arrival time of the slowest topic partition seen so far.

    A lagging or idle partition therefore delays expiry. Timestamps are persisted when a new partition
    appears and otherwise about once a minute, since stale values only make expiry more conservative.
    """

    def __init__(self, folder: Folder):
        self.table = Table(folder, "topic_partition int, reached timestamp")
        self._stored: dict[int, datetime] | None = None
        self._reached: dict[int, datetime] = {}

    def advance(self, messages: DataFrame) -> datetime | None:
        """Update per-partition progress from a batch and return the low watermark across known partitions."""
        if self._stored is None:
            self._stored = (
                _times_by_partition(self.table.read()) if self.table.parts() else {}
            )
            self._reached = dict(self._stored)
        for partition, latest in _times_by_partition(
            messages.groupBy("topic_partition").agg(F.max("arrived_at"))
        ).items():
            self._reached[partition] = max(latest, self._reached.get(partition, latest))
        if not self._reached:
            return None
        watermark = min(self._reached.values())
        if (
            self._reached.keys() != self._stored.keys()
            or watermark >= min(self._stored.values()) + MINUTE
        ):
            partition_times = pa.table(
                [list(self._reached), list(self._reached.values())],
                self.table.schema.names,
            )
            self.table.replace(
                self.table.spark.createDataFrame(partition_times).coalesce(1)
            )
            self._stored = dict(self._reached)
        return watermark


def _times_by_partition(df: DataFrame) -> dict[int, datetime]:
    partitions, timestamps = df.toArrow().columns
    return dict(
        zip(
            partitions.to_pylist(),
            timestamps.cast(pa.timestamp("us", "UTC")).to_pylist(),
        )
    )
