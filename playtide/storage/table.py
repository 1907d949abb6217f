"""Parquet tables with atomic writes that are idempotent per batch.

Spark writes each batch to its own folder. A small versioned manifest then lists the folders
that make up the table and each writer's last committed batch. A job that fails before committing
the manifest leaves the table unchanged, and a replayed batch finds its commit and skips the write.
"""

from __future__ import annotations

import json
import math
import time
from collections import defaultdict
from collections.abc import Collection, Sequence
from contextlib import suppress
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtide.folders import Folder, OwnedFolder
from playtide.functions.clock import epoch_micros
from playtide.runtime import (
    run_or_defer_maintenance,
    empty_dataframe,
    runs_locally,
    session_defaults,
)

# Parts smaller than SMALL_PART_BYTES are compacted once this many of similar size accumulate.
PARTS_PER_MERGE = 8
SMALL_PART_BYTES = 256 * 2**20

# Scans up to this total size are coalesced to one partition, so aggregations avoid a shuffle.
SINGLE_TASK_MAX_BYTES = 2**19

# Retention period for replaced files, so that in-flight readers can finish.
READER_GRACE_SECONDS = 6 * 3600

# Spark's default timestamp encoding has no statistics, so time filters couldn't skip row groups.
WRITE_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Local writes are rarely large enough to use every core at a partition size tuned for a cluster.
LOCAL_WRITE_DEFAULTS = WRITE_DEFAULTS | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8MB"
}


class ConcurrentRewriteError(RuntimeError):
    """Another writer already replaced the parts targeted by this write. Nothing was committed."""


class Batch(NamedTuple):
    """Identifies a unit of work. Batch numbers increase monotonically per writer."""

    writer: str
    number: int


class Part(NamedTuple):
    """A folder of Parquet files.

    `newest` is the maximum of the table's `clock` column, in microseconds. A `reserved` part is pending a rewrite.
    """

    folder: str
    shard: str | None
    size: int
    newest: int | None
    reserved: bool = False


class CommitResult(NamedTuple):
    """Metadata of a committed write, including the version it created and the version it read."""

    batch_number: int | None
    rows: int
    version: int
    based_on: int


class Snapshot(NamedTuple):
    """One version of a table. Version 0 is the empty table."""

    version: int
    parts: tuple[Part, ...]
    receipts: dict[str, CommitResult]

    def receipt(self, batch: Batch | None) -> CommitResult | None:
        """Return the writer's last commit if it is for this batch or a later one, otherwise None."""
        last_commit = self.receipts.get(batch.writer) if batch else None
        return (
            last_commit
            if last_commit and last_commit.batch_number >= batch.number
            else None
        )


class Table:
    """A versioned Parquet table, created on first write.

    `shard_by` partitions the files, so that a job can read or rewrite individual shards.
    `clock` names the timestamp column used to expire old parts without scanning them.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        shard_by: Column | None = None,
        clock: str | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._shard_by = shard_by
        self._clock = clock
        self._manifests = folder / "_manifests"
        self._known = Snapshot(0, (), {})
        self._unused_since: dict[OwnedFolder, float | None] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, using exponential search to avoid listing all manifests."""
        version, step = self._known.version, 1
        while step:
            if (self._manifests / _manifest_name(version + step)).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known = latest = self.snapshot_at(version)
        return latest

    def snapshot_at(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(0, (), {})
        if version == (cached_snapshot := self._known).version:
            return cached_snapshot
        manifest = json.loads(self._manifests.read_text(_manifest_name(version)))
        commits = {
            writer: CommitResult(**commit)
            for writer, commit in manifest["receipts"].items()
        }
        return Snapshot(
            version, tuple(Part(**part) for part in manifest["parts"]), commits
        )

    def has(self, batch: Batch | None) -> bool:
        return self.snapshot().receipt(batch) is not None

    def next_batch(self, writer: str) -> Batch:
        last_commit = self.snapshot().receipts.get(writer)
        return Batch(writer, last_commit.batch_number + 1 if last_commit else 0)

    def parts(self, shards: Collection[str | None] | None = None) -> list[Part]:
        return [
            part
            for part in self.snapshot().parts
            if shards is None or part.shard in shards
        ]

    def parts_added(self, after: int, through: int) -> list[Part]:
        """Return the parts present in version `through` but not in version `after`."""
        previous_parts = set(self.snapshot_at(after).parts)
        return [
            part
            for part in self.snapshot_at(through).parts
            if part not in previous_parts
        ]

    def scan(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts into a DataFrame."""
        if not parts:
            return empty_dataframe(self.spark, self.schema)
        paths = [(self.folder / part.folder).path for part in parts]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return (
            df.coalesce(1)
            if sum(part.size for part in parts) <= SINGLE_TASK_MAX_BYTES
            else df
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self.scan(self.parts())

    def written_by(self, commit: CommitResult) -> DataFrame:
        """Return the rows added by a commit."""
        return self.scan(
            self.parts_added(commit.version - 1, commit.version) if commit.rows else []
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append `df` unless the batch is already committed. Return the number of rows added."""
        return 0 if self.has(batch) else self.write(df, batch).rows

    def replace(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Overwrite the table with `df`, which may be derived from it. Return the row count."""
        return self.write(df, batch, replacing=self.parts()).rows

    def write(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        replacing: Sequence[Part] = (),
        based_on: Snapshot | None = None,
    ) -> CommitResult:
        """Atomically append `df` and remove the parts in `replacing`."""
        based_on = based_on or self.snapshot()
        if existing_commit := based_on.receipt(batch):
            return existing_commit
        row_count, parts = self._store(df)
        if not (parts or replacing or batch):
            return CommitResult(None, 0, based_on.version, based_on.version)
        commit = self._commit(parts, replacing, batch, row_count, based_on.version)
        run_or_defer_maintenance(self._merge_small_parts)
        self.free_replaced_files(READER_GRACE_SECONDS)
        return commit

    def reserve(self, shards: Collection[str | None] | None = None) -> list[Part]:
        """Reserve and return the current parts, excluding them from compaction so a long rewrite can finish."""
        while True:
            parts = self.parts(shards)
            with suppress(ConcurrentRewriteError):
                if unreserved := [part for part in parts if not part.reserved]:
                    self._commit(
                        [part._replace(reserved=True) for part in unreserved],
                        unreserved,
                    )
                return [part._replace(reserved=True) for part in parts]

    def drop(self, parts: Sequence[Part], batch: Batch | None = None) -> None:
        self._commit([], parts, batch)

    def expire(self, through: datetime) -> None:
        """Drop the parts whose maximum `clock` timestamp is at or before `through`."""
        cutoff = epoch_micros(through)
        if expired := [
            part
            for part in self.parts()
            if part.newest is not None and part.newest <= cutoff
        ]:
            with suppress(ConcurrentRewriteError):
                self.drop(expired)

    def free_replaced_files(self, grace_seconds: float) -> None:
        """Delete files written by this instance that have been unreferenced for at least `grace_seconds`."""
        now = time.monotonic()
        in_use = {part.folder.partition("/")[0] for part in self.parts()}
        for folder, unused_since in list(self._unused_since.items()):
            self._unused_since[folder] = unused_since = (
                None if folder.name in in_use else unused_since or now
            )
            if unused_since and now - unused_since >= grace_seconds:
                folder.discard()
                self._unused_since.pop(folder, None)

    def _condense(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows for compaction. Sorting lets lookups skip Parquet pages."""
        return df.hint("rebalance").sortWithinPartitions(self.schema.names[0])

    def _store(self, df: DataFrame) -> tuple[int, list[Part]]:
        folder = self.folder.new_child("rows")
        df = df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )
        partition_columns = []
        if self._shard_by is not None:
            partition_columns = ["shard"]
            df = df.withColumn("shard", self._shard_by).hint("rebalance", "shard")
        max_timestamp = (
            F.max(F.unix_micros(self._clock))
            if self._clock
            else F.lit(None).cast("bigint")
        )
        observation = Observation()
        df = df.observe(
            observation, F.count("*").alias("rows"), max_timestamp.alias("newest")
        )
        with session_defaults(
            df.sparkSession,
            LOCAL_WRITE_DEFAULTS if runs_locally(self.spark) else WRITE_DEFAULTS,
        ):
            df.write.partitionBy(*partition_columns).parquet(folder.path)
        metrics = observation.get
        if not metrics["rows"]:
            folder.discard()
            return 0, []
        self._unused_since[folder] = None
        if not partition_columns:
            return metrics["rows"], [
                Part(folder.name, None, folder.size(), metrics["newest"])
            ]
        return metrics["rows"], [
            Part(
                f"{folder.name}/{shard.name}",
                _shard_value(shard.name),
                shard.size(),
                metrics["newest"],
            )
            for shard in folder.subfolders()
        ]

    def _commit(
        self,
        added: Sequence[Part],
        dropped: Sequence[Part],
        batch: Batch | None = None,
        row_count: int = 0,
        based_on: int = 0,
    ) -> CommitResult:
        """Write the next manifest, retrying with a new version if another writer commits first."""
        dropped_parts = set(dropped)
        while True:
            current = self.snapshot()
            if existing_commit := current.receipt(batch):
                return existing_commit
            if not dropped_parts.issubset(current.parts):
                raise ConcurrentRewriteError(self.folder.path)
            commit = CommitResult(
                batch.number if batch else None,
                row_count,
                current.version + 1,
                based_on,
            )
            commits = (
                {**current.receipts, batch.writer: commit}
                if batch
                else current.receipts
            )
            parts = tuple(
                part for part in (*current.parts, *added) if part not in dropped_parts
            )
            manifest = {
                "parts": [part._asdict() for part in parts],
                "receipts": {
                    writer: last_commit._asdict()
                    for writer, last_commit in commits.items()
                },
            }
            if self._manifests.create_text(
                _manifest_name(commit.version), json.dumps(manifest)
            ):
                self._known = Snapshot(commit.version, parts, commits)
                return commit

    def _merge_small_parts(self) -> None:
        """Compact small parts of similar size so that frequent batches don't accumulate small files."""
        size_tiers = defaultdict(list)
        for part in self._known.parts:
            if part.size < SMALL_PART_BYTES and not part.reserved:
                size_tiers[
                    part.shard, int(math.log(part.size, PARTS_PER_MERGE))
                ].append(part)
        parts_to_compact = [
            part
            for tier in size_tiers.values()
            if len(tier) >= PARTS_PER_MERGE
            for part in tier
        ]
        if parts_to_compact:
            _, compacted_parts = self._store(
                self._condense(self.scan(parts_to_compact))
            )
            with suppress(ConcurrentRewriteError):
                self._commit(compacted_parts, parts_to_compact)


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _shard_value(folder_name: str) -> str | None:
    value = folder_name.partition("=")[2]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value
