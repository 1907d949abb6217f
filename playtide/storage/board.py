"""Leaderboard storage."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.functions.clock import timestamp_literal
from playtide.functions.payloads import leaderboard_member
from playtide.operators.ranking import top_content
from playtide.runtime import collect_scalars
from playtide.settings import LEADERBOARD_KEY, LEADERBOARD_TTL, LEADERBOARD_SIZE
from playtide.sinks.key_value import tombstone_entry, sorted_set_entry
from playtide.storage.table import Table


class Leaderboard:
    """Member scores with a shared TTL of two minutes from the last write.

    Every write replaces the whole table atomically, so readers never see an empty or partial ranking mid-write.
    `outcome` records how the last write affected a member: "added", "overwritten" or "kept".
    """

    def __init__(self, folder: Folder):
        self.table = Table(
            folder,
            "content_id bigint, score bigint, outcome string, expires_at timestamp",
        )

    def members(self, as_of: datetime) -> DataFrame:
        return self.table.read().filter(F.col("expires_at") > timestamp_literal(as_of))

    def top(self, as_of: datetime, limit: int = LEADERBOARD_SIZE) -> DataFrame:
        return top_content(self.members(as_of), limit)

    def adopt(self, scores: DataFrame) -> None:
        """Import an external leaderboard, starting the TTL from its latest `updated_at`."""
        (last_updated_at,) = collect_scalars(scores, F.max("updated_at"))
        if last_updated_at is not None:
            self._write(scores.withColumn("outcome", F.lit("kept")), last_updated_at)

    def replace(self, scores: DataFrame, as_of: datetime) -> None:
        """Overwrite the leaderboard with `scores`, discarding all existing members."""
        self._write(scores.withColumn("outcome", F.lit("added")), as_of)

    def upsert(self, updates: DataFrame, as_of: datetime) -> None:
        """Upsert scores and refresh the TTL of the whole leaderboard. No-op if `updates` is empty."""
        if updates.isEmpty():
            return
        existing = self.members(as_of).select(
            "content_id", F.col("score").alias("stored")
        )
        outcome = F.when(F.col("score").isNull(), "kept").when(
            F.col("stored").isNull(), "added"
        )
        merged = existing.join(updates, "content_id", "full").withColumns(
            {
                "outcome": outcome.otherwise("overwritten"),
                "score": F.coalesce("score", "stored"),
            }
        )
        self._write(merged, as_of)

    def entries(self) -> DataFrame:
        """Return the leaderboard as sorted set entries, plus a tombstone that clears earlier versions."""
        snapshot = self.table.snapshot()
        version = F.lit(snapshot.version)
        entry = sorted_set_entry(
            F.lit(LEADERBOARD_KEY),
            leaderboard_member(),
            F.col("score"),
            version,
            version,
            F.col("expires_at"),
        )
        members = self.table.scan(snapshot.parts).select(entry.alias("entry"))
        tombstone = self.table.spark.range(1, numPartitions=1).select(
            tombstone_entry(F.lit(LEADERBOARD_KEY), version)
        )
        return members.union(tombstone).select("entry.*")

    def _write(self, members: DataFrame, as_of: datetime) -> None:
        self.table.replace(
            members.withColumn("expires_at", timestamp_literal(as_of + LEADERBOARD_TTL))
        )
