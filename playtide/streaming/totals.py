"""Streaming aggregates: lifetime totals per content id and daily totals for reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.functions.arithmetic import sum_columns
from playtide.functions.clock import utc_date
from playtide.functions.metrics import engagement_seconds
from playtide.operators.enrich import enrich, with_content
from playtide.runtime import cached
from playtide.schemas import ARRIVAL_SCHEMA, ARRIVAL_ORDER
from playtide.storage.keyed import KeyedTable
from playtide.storage.table import Batch, Table
from playtide.streaming.dedup import DeduplicatedEventsJob
from playtide.streaming.ingest import Reader


class ContentState(DeduplicatedEventsJob):
    """Tracks the lifetime count and latest event per content id. Late events never overwrite newer ones."""

    values = ("content_id", "event_type", "event_ts", "duration_ms", "device")

    def __init__(self, folder: Folder, catalog: Reader):
        self.catalog = catalog
        self.state = KeyedTable(
            folder / "state",
            "content_id bigint, counter bigint, "
            "newest struct<event_ts timestamp, event_id bigint, event_type string, device string, "
            "engagement_pct double>, "
            f"last_arrived struct<{ARRIVAL_SCHEMA}, event_id bigint>",
            _combine_content_state,
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        candidates = rows.select(
            "content_id",
            F.lit(1).alias("counter"),
            F.struct(
                "event_ts", "event_id", "event_type", "device", "duration_ms"
            ).alias("newest"),
            F.struct(*ARRIVAL_ORDER, "event_id").alias("last_arrived"),
        )
        # Aggregate first, so that only the batch's latest event per content id is enriched.
        enriched = enrich(
            _combine_content_state(candidates).select("*", "newest.*"), self.catalog()
        )
        latest_event = F.struct(
            "event_ts", "event_id", "event_type", "device", "engagement_pct"
        )
        self.state.merge(enriched.withColumn("newest", latest_event), batch)

    def result(self) -> DataFrame:
        event_fields = (
            "event_id",
            "event_ts",
            "event_type",
            "device",
            "engagement_pct",
        )
        return self.state.read().select(
            "content_id",
            "counter",
            *(F.col("newest")[name].alias(f"newest_{name}") for name in event_fields),
            F.col("last_arrived.event_id").alias("last_arrived_event_id"),
        )


class DailyRollup(DeduplicatedEventsJob):
    """Maintains a table of daily totals. Each batch rewrites only the dates that it has events for."""

    values = ("content_id", "event_type", "event_ts", "duration_ms")

    def __init__(self, folder: Folder, catalog: Reader):
        self.catalog = catalog
        self.days = Table(
            folder / "days",
            "event_date date, content_type string, event_type string, "
            "event_count bigint, timed_events bigint, duration_ms bigint",
            shard_by=F.col("event_date"),
        )

    def process(self, rows: DataFrame, batch: Batch) -> None:
        event_metrics = with_content(rows, self.catalog()).withColumns(
            {
                "event_date": utc_date("event_ts"),
                "event_count": F.lit(1),
                "timed_events": F.col("duration_ms").isNotNull().cast("int"),
            }
        )
        with cached(_sum_daily_totals(event_metrics)) as increments:
            # Safe to collect: there is one row per date, regardless of batch size.
            affected_dates = increments.select(
                F.col("event_date").cast("string")
            ).distinct()
            parts = self.days.parts(shards={day for (day,) in affected_dates.collect()})
            self.days.write(
                _sum_daily_totals(increments.unionByName(self.days.scan(parts))),
                batch,
                replacing=parts,
            )

    def result(self) -> DataFrame:
        seconds = engagement_seconds(F.col("duration_ms"))
        return (
            self.days.read()
            .withColumn("engagement_seconds", seconds)
            .drop("duration_ms")
        )


def _combine_content_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy("content_id").agg(
        *sum_columns("counter"),
        F.max("newest").alias("newest"),
        F.max("last_arrived").alias("last_arrived"),
    )


def _sum_daily_totals(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("event_date", "content_type", "event_type")
    return grouped.agg(*sum_columns("event_count", "timed_events", "duration_ms"))
