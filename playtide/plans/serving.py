"""Pipelines that populate the serving store and leaderboard, using fakes for external systems."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.functions.clock import SECOND, within
from playtide.jobs.leaderboard import rebuild_leaderboard
from playtide.operators.buckets import minute_buckets, trailing_range, trailing_scores
from playtide.operators.enrich import enrich
from playtide.operators.latest import answer_lookups
from playtide.plans import EXPORTED_AT
from playtide.runtime import cached, collect_scalars, create_work_folder
from playtide.settings import (
    LEADERBOARD_WINDOW_MINUTES,
    LEADERBOARD_SIZE,
    COUNTER_PREFIX,
    LATEST_PREFIX,
)
from playtide.sinks.key_value import publish
from playtide.sinks.stand_ins import PAYLOAD_SCHEMA, received_events, stored_entries
from playtide.sources.dataset import Dataset
from playtide.sources.replay import compute_split_points, publish_slices, slice_number
from playtide.sources.topics import FolderTopic
from playtide.storage.table import Batch
from playtide.storage.warehouse import Warehouse
from playtide.streaming.fanout import FanOut
from playtide.streaming.monitor import ServingMonitor


def fanout_changes_to_sinks(
    spark: SparkSession, data_dir: str, read_at: datetime = EXPORTED_AT
) -> DataFrame:
    """Stream the topic through the fan-out job and compare the sinks for each content item."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "fanout"))
    job = _create_fake_sink_fanout(dataset, warehouse)
    job.replay(dataset.messages(), "arrived_at", warehouse.folder)

    table_counts = (
        warehouse.analytics.read()
        .groupBy("content_id")
        .agg(F.count("*").alias("table_rows"))
    )
    received = received_events(spark, warehouse.stand_in_receiver)
    posted_counts = received.groupBy("content_id").agg(
        F.count("*").alias("posted_events")
    )
    is_counter, is_latest = (
        F.col("entry_key").startswith(prefix)
        for prefix in (COUNTER_PREFIX, LATEST_PREFIX)
    )
    store_values = (
        stored_entries(spark, job.store, read_at)
        .filter(is_counter | is_latest)
        .groupBy(
            F.substring_index("entry_key", ":", -1).cast("bigint").alias("content_id")
        )
        .agg(
            F.max(F.when(is_counter, F.col("entry_value").cast("bigint"))).alias(
                "counter"
            ),
            F.max(F.when(is_latest, _parse_stored_payload())).alias("latest"),
        )
    )
    return (
        table_counts.join(store_values, "content_id", "left")
        .join(posted_counts, "content_id", "left")
        .fillna(0, ["counter", "posted_events"])
        .select(
            "content_id",
            "table_rows",
            "counter",
            "posted_events",
            F.col("latest.event_id").alias("latest_event_id"),
            F.col("latest.engagement_pct").alias("latest_engagement_pct"),
        )
    )


def stream_serving_latency(
    spark: SparkSession, data_dir: str, interval: timedelta = 10 * SECOND
) -> DataFrame:
    """Return per-batch latency metrics for a fan-out job during catch-up and live processing.

    The archive is replayed in slices, with its final two intervals published separately. The first queues as
    backlog behind the last slice. The second arrives when the job is idle and measures steady-state latency.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "latency"))
    (last_arrival,) = collect_scalars(dataset.messages(), F.max("arrived_at"))
    phase = slice_number(
        "arrived_at",
        [last_arrival - 2 * interval, last_arrival - interval] if last_arrival else [],
    )
    history, backlog, live = (dataset.messages().filter(phase == n) for n in range(3))
    with warehouse.folder.new_child("topic") as topic_folder:
        topic = FolderTopic(topic_folder)
        monitor = ServingMonitor(warehouse.folder / "readings", topic)
        with _create_fake_sink_fanout(dataset, warehouse, monitor).running(
            topic, warehouse.folder / "progress"
        ) as query:
            split_points = compute_split_points(history, "arrived_at")
            for slice_index in publish_slices(
                history, "arrived_at", split_points, topic
            ):
                if slice_index == len(split_points):
                    topic.publish(backlog)
                query.processAllAvailable()
            topic.publish(live)
    return monitor.readings.read()


def publish_serving_keys(
    spark: SparkSession, data_dir: str, read_at: datetime = EXPORTED_AT
) -> DataFrame:
    """Publish counters, latest events and buckets for all streamed events, and return the store's entries.

    For latest-event entries, the returned value is the event ID from the payload.
    """
    warehouse = _create_warehouse_with_views(Dataset(spark, data_dir))
    store = warehouse.stand_in_store
    publish(warehouse.views.entries(), store)
    is_latest = F.col("entry_key").startswith(LATEST_PREFIX)
    entry_value = F.when(is_latest, _parse_stored_payload()["event_id"]).otherwise(
        F.col("entry_value").cast("bigint")
    )
    return stored_entries(spark, store, read_at).withColumn("entry_value", entry_value)


def leaderboard_rebuild(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXPORTED_AT,
    window_minutes: int = LEADERBOARD_WINDOW_MINUTES,
    top_n: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Save the source's minute buckets, rebuild the stored leaderboard from them, and return the top entries."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "board"))
    warehouse.board.adopt(dataset.board_scores())
    warehouse.minute_buckets.replace(
        minute_buckets(dataset.events()).sortWithinPartitions("bucket_start")
    )
    return rebuild_leaderboard(
        warehouse.minute_buckets.read(), warehouse.board, as_of, window_minutes, top_n
    )


def leaderboard_from_serving_state(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Build and publish the live leaderboard from the stream's unexpired buckets."""
    warehouse = _create_warehouse_with_views(Dataset(spark, data_dir))
    store = warehouse.stand_in_store
    return rebuild_leaderboard(
        warehouse.views.live_buckets(as_of), warehouse.board, as_of, store=store
    )


def leaderboard_upsert_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Upsert scores for the last ten minutes into the stored leaderboard and return all its members."""
    dataset = Dataset(spark, data_dir)
    leaderboard = Warehouse(create_work_folder(spark, "board")).board
    leaderboard.adopt(dataset.board_scores())
    recent_events = dataset.events().filter(within("event_ts", *trailing_range(as_of)))
    with cached(trailing_scores(minute_buckets(recent_events), as_of)) as updates:
        leaderboard.upsert(updates, as_of)
    return leaderboard.members(as_of)


def lookup_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged latest-event lookup against the store's state as of the request time."""
    dataset = Dataset(spark, data_dir)
    return answer_lookups(
        dataset.latest_lookups(), dataset.streamed_events(), dataset.catalog()
    )


def lookup_current_latest(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Return the unexpired latest event in the serving views for each requested content item."""
    dataset = Dataset(spark, data_dir)
    return _create_warehouse_with_views(dataset).views.latest_events(
        dataset.latest_lookups(), as_of
    )


def _create_fake_sink_fanout(
    dataset: Dataset, warehouse: Warehouse, monitor: ServingMonitor | None = None
) -> FanOut:
    return FanOut.into(
        warehouse,
        dataset.catalog,
        warehouse.stand_in_store,
        warehouse.stand_in_receiver,
        monitor,
    )


def _create_warehouse_with_views(dataset: Dataset) -> Warehouse:
    """Create a warehouse and populate its serving views with all streamed events."""
    warehouse = Warehouse(create_work_folder(dataset.spark, "serving"))
    with cached(dataset.streamed_events()) as events:
        warehouse.views.apply(enrich(events, dataset.catalog()), Batch("archive", 0))
    return warehouse


def _parse_stored_payload() -> Column:
    return F.from_json("entry_value", PAYLOAD_SCHEMA)
