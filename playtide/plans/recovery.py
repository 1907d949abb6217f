"""Recovery pipelines for the sinks: backfill after a CDC outage, retry after a receiver outage, and purge bots."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.functions.clock import HOUR, timestamp_literal, shifted, within
from playtide.jobs.backfill import Backfill
from playtide.jobs.purge import purge_users
from playtide.operators.dedup import earliest_copy
from playtide.operators.joins import lookup_join
from playtide.plans import EXPORTED_AT
from playtide.reports.leaderboards import rapid_players
from playtide.runtime import materialize, create_work_folder
from playtide.schemas import ARRIVAL_ORDER
from playtide.settings import SEEN_TTL
from playtide.sinks.stand_ins import FolderReceiver, received_events
from playtide.sources.dataset import Dataset
from playtide.sources.replay import compute_split_points, publish_slices
from playtide.sources.topics import FolderTopic
from playtide.storage.analytics import BACKFILL, STREAM
from playtide.storage.destinations import Destinations
from playtide.storage.warehouse import Warehouse
from playtide.streaming.fanout import FanOut


def fanout_and_backfill_share_seen(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = datetime(2026, 1, 8, 10, tzinfo=UTC),
) -> DataFrame:
    """Backfill the past hour during a fan-out run and return accepted events with suppressed duplicate counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "shared-seen"))
    store = warehouse.stand_in_store
    receiver = warehouse.stand_in_receiver
    start = run_at - HOUR
    backfill = Backfill(
        warehouse.ledger, Destinations(warehouse.analytics, warehouse.views, store)
    )
    split_points = sorted(
        {*compute_split_points(dataset.messages(), "arrived_at"), run_at}
    )
    with warehouse.folder.new_child("topic") as topic_folder:
        topic = FolderTopic(topic_folder)
        job = FanOut.into(warehouse, dataset.catalog, store, receiver)
        with job.running(topic, warehouse.folder / "progress") as query:
            for slice_index in publish_slices(
                dataset.messages(), "arrived_at", split_points, topic
            ):
                query.processAllAvailable()
                if slice_index == split_points.index(run_at):
                    backfill.run_range(
                        dataset.events(),
                        dataset.catalog(),
                        start.isoformat(),
                        run_at.isoformat(),
                        run_at,
                    )

    stored = warehouse.analytics.read().select(
        "event_id", "content_id", "writer", *ARRIVAL_ORDER
    )
    streamed = stored.filter(F.col("writer") == STREAM)
    # The call log identifies accepted arrivals. Among duplicates with the same arrival time, the first was accepted.
    deduped = (
        streamed.groupBy("event_id", "arrived_at")
        .agg(earliest_copy(streamed).alias("first"))
        .select("first.*")
    )
    posted = deduped.join(
        warehouse.calls.read(), ["event_id", "arrived_at"], "left_semi"
    )
    accepted = materialize(
        posted.unionByName(stored.filter(F.col("writer") == BACKFILL))
    )

    events_in_range = dataset.events().filter(within("event_ts", start, run_at))
    backfill_attempts = events_in_range.select(
        "event_id", timestamp_literal(run_at), F.lit(BACKFILL)
    )
    write_attempts = streamed.select("event_id", "arrived_at", "writer").union(
        backfill_attempts
    )
    sink_counts = _count_rows_by_key(
        ["event_id"], table_rows=stored, posts=received_events(spark, receiver)
    )
    accepted_with_counts = _with_suppressed_counts(accepted, write_attempts).join(
        sink_counts, "event_id"
    )
    return _with_counters(accepted_with_counts, warehouse.views.contents.read())


def fanout_through_receiver_outage(
    spark: SparkSession,
    data_dir: str,
    outage_at: datetime = datetime(2026, 1, 5, 13, tzinfo=UTC),
) -> DataFrame:
    """Stream through a receiver outage and restart, counting pending events and deliveries before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "outage"))
    healthy, hanging, recovered = (
        FolderReceiver((warehouse.folder / phase).uri, hangs=phase == "hanging")
        for phase in ("before", "hanging", "after")
    )
    split_points = sorted(
        {*compute_split_points(dataset.messages(), "arrived_at"), outage_at}
    )
    with warehouse.folder.new_child("topic") as topic_folder:
        topic = FolderTopic(topic_folder)

        def run_fanout(receiver: FolderReceiver) -> FanOut:
            reopened = Warehouse(warehouse.folder)
            job = FanOut.into(
                reopened,
                dataset.catalog,
                reopened.stand_in_store,
                receiver,
                retrying=True,
            )
            job.drain(topic, warehouse.folder / "progress")
            return job

        for slice_index in publish_slices(
            dataset.messages(), "arrived_at", split_points, topic
        ):
            job = run_fanout(
                healthy if slice_index <= split_points.index(outage_at) else hanging
            )
        pending = job.outbox.pending()
        counters = warehouse.views.contents.read()
        run_fanout(recovered)

    delivered_before, delivered_after = (
        received_events(spark, receiver) for receiver in (healthy, recovered)
    )
    events_by_status = {
        "delivered_before": delivered_before,
        "pending": pending,
        "delivered_after": delivered_after,
    }
    return _with_counters(
        _count_rows_by_key(["event_id", "content_id"], **events_by_status), counters
    )


def purge_users_from_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history, purge suspected bots, and summarize the remaining data per content item."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "purge"))
    analytics = warehouse.analytics
    views = warehouse.views
    views.carry_over(dataset.carried_counters())
    Backfill(warehouse.ledger, Destinations(analytics, views)).run_all(
        dataset.events(), dataset.catalog(), EXPORTED_AT
    )
    rows_before = analytics.read()
    purge_users(warehouse, rapid_players(analytics.events()))

    tables = {
        "rows_before": rows_before,
        "table_rows": analytics.read(),
        "buckets": views.buckets.read(),
    }
    counts = _count_rows_by_key(["content_id"], **tables)
    return (
        views.contents.read()
        .join(counts, "content_id", "left")
        .fillna(0, counts.columns[1:])
        .select(
            "content_id",
            (F.col("rows_before") - F.col("table_rows")).alias("removed_events"),
            "table_rows",
            "counter",
            "buckets",
            F.col("latest.event_id").alias("latest_event_id"),
        )
    )


def _count_rows_by_key(keys: list[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key, with one count column for each named table."""
    tagged_dfs = (
        df.select(*keys, F.lit(name).alias("table")) for name, df in tables.items()
    )
    count_exprs = (F.count_if(F.col("table") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged_dfs).groupBy(*keys).agg(*count_exprs)


def _with_suppressed_counts(
    accepted: DataFrame, write_attempts: DataFrame
) -> DataFrame:
    """Count suppressed duplicates per writer within each acceptance's TTL. An ID is accepted at most once per TTL."""
    acceptances = accepted.groupBy("event_id").agg(
        F.collect_list(
            F.struct(F.col("arrived_at").alias("accepted_at"), "content_id", "writer")
        ).alias("acceptances")
    )
    joined = lookup_join(
        write_attempts.withColumnRenamed("writer", "offered_by"),
        acceptances,
        "event_id",
    )
    arrived_at = F.col("arrived_at")
    is_within_ttl = (F.col("accepted_at") <= arrived_at) & (
        arrived_at < shifted("accepted_at", SEEN_TTL)
    )
    suppressed_counts = (
        (
            F.count_if(F.col("offered_by") == writer)
            - (F.col("writer") == writer).cast("int")
        ).alias(f"refused_{writer}")
        for writer in (STREAM, BACKFILL)
    )
    return (
        joined.select("event_id", "arrived_at", "offered_by", F.inline("acceptances"))
        .filter(is_within_ttl)
        .groupBy("event_id", "accepted_at", "content_id", "writer")
        .agg(*suppressed_counts)
    )


def _with_counters(df: DataFrame, counters: DataFrame) -> DataFrame:
    counters = counters.select("content_id", "counter")
    return lookup_join(materialize(df), counters, "content_id").select(
        *df.columns, "counter"
    )
