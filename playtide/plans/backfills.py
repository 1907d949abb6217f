"""Plans that backfill a time range, merge into existing counters, or backfill after or during streaming."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.functions.clock import is_within_ttl
from playtide.jobs.backfill import Backfill
from playtide.operators.changes import valid_inserts
from playtide.operators.joins import lookup_join
from playtide.operators.membership import IdBloomFilter, confirm_seen
from playtide.plans import EXPORTED_AT
from playtide.reports.source import find_missing_ranges
from playtide.runtime import create_work_folder
from playtide.schemas import ENRICHED_COLUMNS
from playtide.settings import SEEN_TTL
from playtide.sources.dataset import Dataset
from playtide.sources.replay import compute_split_points, publish_slices
from playtide.sources.topics import FolderTopic
from playtide.storage.analytics import BACKFILL, STREAM
from playtide.storage.destinations import Destinations
from playtide.storage.warehouse import Warehouse
from playtide.streaming.ingest import ClaimingIngest


def backfill_time_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2026-01-08T09:00:00",
    end: str = "2026-01-08T10:00:00",
    run_at: datetime = EXPORTED_AT,
) -> DataFrame:
    """Backfill a time range into the table and the store, skipping events marked as seen, and read the table back."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "backfill"))
    warehouse.ledger.adopt(dataset.seen_markers())
    backfill = Backfill(
        warehouse.ledger,
        Destinations(warehouse.analytics, warehouse.views, warehouse.stand_in_store),
    )
    backfill.run_range(dataset.events(), dataset.catalog(), start, end, run_at)
    return warehouse.analytics.events()


def backfill_merge_counters(
    spark: SparkSession, data_dir: str, run_at: datetime = EXPORTED_AT
) -> DataFrame:
    """Backfill all unseen events into the existing counters and report the increment per content item."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "counters"))
    views = warehouse.views
    warehouse.ledger.adopt(dataset.seen_markers())
    views.carry_over(dataset.carried_counters())
    Backfill(warehouse.ledger, Destinations(views=views)).run_all(
        dataset.events(), dataset.catalog(), run_at
    )

    # All backfilled events share one write time, so each content item has one stored row per minute.
    buckets_by_content = views.buckets.read().groupBy("content_id")
    increments = buckets_by_content.agg(
        F.sum("event_count").alias("added"), F.count("*").alias("buckets_touched")
    )
    return (
        views.contents.read()
        .join(increments, "content_id", "left")
        .fillna(0, ["added", "buckets_touched"])
        .select(
            "content_id",
            (F.col("counter") - F.col("added")).alias("carried_count"),
            "added",
            "counter",
            F.col("latest.event_id").alias("latest_event_id"),
            "buckets_touched",
        )
    )


def backfill_gaps_after_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, then backfill only the events that the stream missed into the same table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "gaps"))
    destinations = Destinations(warehouse.analytics)
    stream = ClaimingIngest(
        dataset.catalog, warehouse.stored_ids, destinations, warehouse.quarantine
    )
    stream.replay(dataset.messages(), "arrived_at", warehouse.folder)
    Backfill(warehouse.stored_ids, destinations).run_all(
        dataset.events(), dataset.catalog(), EXPORTED_AT
    )
    return warehouse.analytics.read().select(*ENRICHED_COLUMNS, "writer")


def backfill_during_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and a stream concurrently on the same ids, and report each event's writer and content counter."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "race"))
    destinations = Destinations(warehouse.analytics, warehouse.views)
    stream = ClaimingIngest(
        dataset.catalog, warehouse.stored_ids, destinations, warehouse.quarantine
    )
    with warehouse.folder.new_child("topic") as topic_folder:
        topic = FolderTopic(topic_folder)
        messages = dataset.messages()
        with stream.running(topic, warehouse.folder / "progress") as query:
            for slice_index in publish_slices(
                messages,
                "arrived_at",
                compute_split_points(messages, "arrived_at"),
                topic,
            ):
                if slice_index == 0:
                    Backfill(warehouse.stored_ids, destinations).run_all(
                        dataset.events(), dataset.catalog(), EXPORTED_AT
                    )
                query.processAllAvailable()

    write_attempts = valid_inserts(dataset.decoded_messages()).select(
        "event_id", F.lit(STREAM).alias("by")
    )
    write_attempts = write_attempts.union(
        dataset.events().select("event_id", F.lit(BACKFILL))
    )
    is_stream = F.col("by") == STREAM
    attempted_by = (
        F.when(F.bool_and(is_stream), STREAM)
        .when(F.bool_or(is_stream), "both")
        .otherwise(BACKFILL)
    )
    stored_events = warehouse.analytics.read().select(
        "event_id", "writer", "content_id", "duration_ms"
    )
    return (
        lookup_join(
            stored_events,
            warehouse.views.contents.read().select("content_id", "counter"),
            "content_id",
        )
        .join(
            write_attempts.groupBy("event_id").agg(attempted_by.alias("offered_by")),
            "event_id",
            "left",
        )
        .select(
            "event_id", "offered_by", "writer", "content_id", "duration_ms", "counter"
        )
    )


def plan_backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges that need a backfill because the stream missed source events."""
    dataset = Dataset(spark, data_dir)
    return find_missing_ranges(
        dataset.events(), valid_inserts(dataset.decoded_messages())
    )


def seen_ledger_expiry(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Compact a stored copy of the deduplication ledger to one unexpired marker per event."""
    ledger = Warehouse(create_work_folder(spark, "ledger")).ledger
    ledger.adopt(Dataset(spark, data_dir).seen_markers())
    return ledger.shrink(as_of)


def approx_seen_filter(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Check all event ids against a stored Bloom filter of unexpired markers, then verify only the hits exactly."""
    dataset = Dataset(spark, data_dir)
    active_markers = dataset.seen_markers().filter(
        is_within_ttl("claimed_at", SEEN_TTL, as_of)
    )
    bloom_results = IdBloomFilter.build(
        active_markers, create_work_folder(spark, "seen-filter")
    ).screen(dataset.events().select("event_id"))
    return confirm_seen(bloom_results, active_markers)
