"""Apply CDC inserts, updates and deletes to a replica of the source table and to per-content totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.functions.arithmetic import sum_columns
from playtide.operators.changes import (
    DELETE,
    INSERT,
    decode_messages,
    sequenced_changes,
)
from playtide.runtime import cached
from playtide.schemas import (
    ARRIVAL_SCHEMA,
    ARRIVAL_ORDER,
    EVENT_SCHEMA,
    EVENT_COLUMNS,
    EVENT_VALUE_COLUMNS,
)
from playtide.storage.keyed import KeyedTable
from playtide.storage.table import Batch
from playtide.streaming.runner import ViewJob

_TOTAL_COLUMNS = ("inserted_events", "current_events", "current_duration_ms")


class SourceMirror(ViewJob):
    """Upserts the change with the highest LSN for each event, breaking ties by latest arrival.

    Deletes are retained as tombstones, so that an out-of-order change can't restore a deleted row.
    """

    def __init__(self, folder: Folder):
        self.changes = KeyedTable(
            folder / "mirror",
            f"{EVENT_SCHEMA}, op string, lsn bigint, {ARRIVAL_SCHEMA}",
            _get_latest_changes,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return sequenced_changes(decode_messages(stream))

    def process(self, rows: DataFrame, batch: Batch) -> None:
        self.changes.merge(_get_latest_changes(rows), batch)

    def result(self) -> DataFrame:
        active_records = self.changes.read().filter(F.col("op") != DELETE)
        return active_records.select(
            *EVENT_COLUMNS, F.col("op").alias("last_op"), "lsn"
        )


class CorrectedTotals(ViewJob):
    """Incrementally maintains per-content totals of current event versions, plus the count of first inserts.

    For each event ID in a batch, the previous contribution is retracted and the new one is added.
    An update can therefore move an event to another content ID without recomputing any totals.
    """

    def __init__(self, folder: Folder):
        self.versions = KeyedTable(
            folder / "versions",
            f"event_id bigint, first_insert struct<{ARRIVAL_SCHEMA}, content_id bigint>, "
            f"current struct<lsn bigint, {ARRIVAL_SCHEMA}, content_id bigint, duration_ms int>",
            _combine_versions,
        )
        self.totals = KeyedTable(
            folder / "totals",
            "content_id bigint, inserted_events bigint, current_events bigint, current_duration_ms bigint",
            _sum_totals,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return sequenced_changes(decode_messages(stream)).select(
            "event_id",
            F.when(F.col("op") == INSERT, F.struct(*ARRIVAL_ORDER, "content_id")).alias(
                "first_insert"
            ),
            F.struct("lsn", *ARRIVAL_ORDER, "content_id", "duration_ms").alias(
                "current"
            ),
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        with (
            cached(self.versions.lookup(rows.select("event_id"))) as before,
            cached(_combine_versions(rows.unionByName(before))) as after,
        ):
            # Commit the versions table last, so that a replayed batch reads the same `before` state.
            self.totals.merge(
                _sum_totals(
                    _contributions(after, 1).unionByName(_contributions(before, -1))
                ),
                batch,
            )
            self.versions.merge(after, batch)

    def result(self) -> DataFrame:
        return self.totals.read().filter(
            (F.col("inserted_events") > 0) | (F.col("current_events") > 0)
        )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    latest_change = F.max(F.struct("lsn", *ARRIVAL_ORDER, "op", *EVENT_VALUE_COLUMNS))
    return (
        changes.groupBy("event_id")
        .agg(latest_change.alias("deciding"))
        .select("event_id", "deciding.*")
    )


def _combine_versions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("event_id").agg(
        F.min("first_insert").alias("first_insert"), F.max("current").alias("current")
    )


def _sum_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("content_id").agg(*sum_columns(*_TOTAL_COLUMNS))


def _contributions(versions: DataFrame, sign: int) -> DataFrame:
    """Return signed deltas to the totals. A deleted event has no content ID, so it adds nothing to current totals."""

    def build_delta(content_id_column: str, *amounts: Column | int) -> Column:
        signed = (
            (F.lit(amount).cast("bigint") * sign).alias(name)
            for name, amount in zip(_TOTAL_COLUMNS, amounts)
        )
        return F.struct(F.col(content_id_column).alias("content_id"), *signed)

    duration = F.coalesce("current.duration_ms", F.lit(0))
    deltas = F.array(
        build_delta("first_insert.content_id", 1, 0, 0),
        build_delta("current.content_id", 0, 1, duration),
    )
    return versions.select(F.inline(deltas)).filter(F.col("content_id").isNotNull())
