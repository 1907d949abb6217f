"""Tests that stateful streaming jobs return the expected results regardless of batching, failures and restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.plans import load_reference_sql
from playtide.plans.streams import stream_approx_window_audience
from playtide.schemas import DELIVERY_ATTEMPTS_SCHEMA
from playtide.sources.dataset import Dataset
from playtide.sources.replay import compute_split_points, publish_slices
from playtide.sources.topics import FolderTopic
from playtide.storage.table import Batch, Table
from playtide.streaming.buckets import ExpiringBuckets, LateEventSplit, MinuteCounts
from playtide.streaming.clock import TopicClock
from playtide.streaming.confirmation import DeliveryConfirmation
from playtide.streaming.dedup import ExpiringDedup
from playtide.streaming.mirror import CorrectedTotals, SourceMirror
from playtide.streaming.sessions import UserSessions
from playtide.streaming.totals import ContentState, DailyRollup
from playtide.streaming.windows import SlidingTopContent, TrendingSpikes, WindowAudience
from tests.support import (
    assert_same_rows,
    at,
    make_catalog_df,
    envelope,
    event,
    make_events_df,
    make_df,
    message,
    make_messages_df,
    run_sql,
    collect_tuples,
    write_tables,
)

# Job classes, keyed by the name of the reference SQL query their output must match.
JOBS = {
    "stream_dedup_24h": ExpiringDedup,
    "stream_minute_buckets": MinuteCounts,
    "stream_expiring_buckets": ExpiringBuckets,
    "stream_late_event_split": LateEventSplit,
    "stream_sliding_top_content": SlidingTopContent,
    "stream_content_running_state": ContentState,
    "stream_daily_rollup_upsert": DailyRollup,
    "stream_mirror_source_table": SourceMirror,
    "stream_corrected_content_totals": CorrectedTotals,
    "stream_user_sessions": UserSessions,
    "stream_trending_spikes": TrendingSpikes,
    "_exact_window_audience": WindowAudience,
}


def drain_with_crash_and_restart(create_job, topic, checkpoint_dir):
    """Crash the job right after it writes a batch to one of its tables, then restart it from the checkpoint."""

    def write_then_crash(table, *args, **kwargs):
        Table.write(table, *args, **kwargs)
        raise OSError("simulated crash")

    failing_job = create_job()
    for table in vars(failing_job).values():
        if isinstance(table, Table):
            table.write = partial(write_then_crash, table)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        failing_job.drain(topic, checkpoint_dir)
    create_job().drain(topic, checkpoint_dir)


@pytest.fixture(scope="module")
def interrupted_results(spark, awkward_dir, tmp_path_factory, run_ahead):
    """Compute each job's result over three batches, restarting for each batch and crashing during the second."""
    root = tmp_path_factory.mktemp("interrupted")

    def run_job(name):
        job_class = JOBS[name]
        dataset = Dataset(spark.newSession(), awkward_dir)
        folder = Folder(dataset.spark, root / name)
        create_job = partial(
            job_class,
            folder,
            *([dataset.catalog] if job_class in (ContentState, DailyRollup) else []),
        )
        if job_class in (UserSessions, TrendingSpikes):
            source_df = dataset.events().withColumn("random_turn", F.hash("event_id"))
            order_col = "random_turn"
        else:
            source_df = dataset.messages()
            order_col = "arrived_at"
        topic = FolderTopic(folder / "topic", source_df.schema.toDDL())
        checkpoint_dir = folder / "progress"
        for slice_index in publish_slices(
            source_df, order_col, compute_split_points(source_df, order_col, 3), topic
        ):
            if slice_index == 1:
                drain_with_crash_and_restart(create_job, topic, checkpoint_dir)
            else:
                create_job().drain(topic, checkpoint_dir)
        return create_job().result().toArrow()

    return run_ahead("interrupted_results", run_job)


@pytest.mark.parametrize("name", JOBS)
def test_jobs_recover_from_restarts_and_mid_batch_crash(
    interrupted_results, awkward_dir, name
):
    assert_same_rows(
        interrupted_results[name].result(),
        run_sql(awkward_dir, load_reference_sql(name)),
    )


@pytest.mark.parametrize("log_first", [True, False])
def test_confirmations_are_independent_of_stream_arrival_order(
    spark, awkward_dir, folder, log_first
):
    dataset = Dataset(spark, awkward_dir)
    checkpoint_dir = folder / "progress"
    topic = FolderTopic(folder / "topic")
    delivery_log = FolderTopic(folder / "log", DELIVERY_ATTEMPTS_SCHEMA)

    def create_job():
        return DeliveryConfirmation(folder, delivery_log.stream(checkpoint_dir))

    publishers = [
        publish_slices(dataset.messages(), "arrived_at", [at(minutes=5)], topic),
        publish_slices(
            dataset.delivery_attempts(), "attempted_at", [at(minutes=5)], delivery_log
        ),
    ]
    for publisher in reversed(publishers) if log_first else publishers:
        next(publisher)
        drain_with_crash_and_restart(create_job, topic, checkpoint_dir)
        next(publisher)
        create_job().drain(topic, checkpoint_dir)
    assert_same_rows(
        create_job().result(),
        run_sql(awkward_dir, load_reference_sql("stream_delivery_confirmation")),
    )


def feed_events(spark, job, *batches):
    for batch_id, rows in enumerate(batches):
        job.process(job.prepare(make_events_df(spark, rows)), Batch("test", batch_id))
        yield job.result()


def test_late_event_merges_two_sessions(spark, folder):
    initial_events = [
        event(1, 1, event_ts=at()),
        event(2, 2, event_ts=at(minutes=60), duration_ms=None),
    ]
    before_df, after_df = feed_events(
        spark,
        UserSessions(folder),
        initial_events,
        [event(3, 1, event_ts=at(minutes=30))],
    )
    assert_same_rows(
        before_df,
        [(7, at(), at(), 1, 1, 7.0), (7, at(hours=1), at(hours=1), 1, 1, None)],
    )
    assert collect_tuples(after_df) == [(7, at(), at(hours=1), 3, 2, 14.0)]


def test_late_events_retract_spike(spark, folder):
    spike = [event(n, event_ts=at(minutes=10)) for n in range(10)]
    before_df, after_df = feed_events(
        spark,
        TrendingSpikes(folder),
        spike,
        [event(n, event_ts=at()) for n in range(10, 14)],
    )
    assert (collect_tuples(before_df), collect_tuples(after_df)) == (
        [(at(minutes=10), 1, 10, 0)],
        [],
    )


def test_ranking_handles_min_and_max_event_timestamps(spark, folder):
    timestamps = ["0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z"]
    messages = [
        message(n, envelope(event(n), event_ts=ts), at(seconds=n))
        for n, ts in enumerate(timestamps)
    ]
    job = SlidingTopContent(folder)
    job.replay(make_messages_df(spark, messages), "arrived_at", folder)
    assert job.result().count() == 20


def test_daily_rollup_does_not_rewrite_days_without_new_events(spark, folder):
    job = DailyRollup(folder, lambda: make_catalog_df(spark))
    topic = FolderTopic(folder / "topic")
    versions = []
    for day_offsets in ([0, -1], [-1]):
        rows = [
            event(10 * len(versions) + day, event_ts=at(days=day))
            for day in day_offsets
        ]
        topic.publish(make_messages_df(spark, [message(row[0], row) for row in rows]))
        job.drain(topic, folder / "progress")
        versions.append({part.shard: part for part in job.days.parts()})
    assert versions[0]["2026-01-08"] == versions[1]["2026-01-08"]
    assert versions[0]["2026-01-07"] != versions[1]["2026-01-07"]


def test_expired_buckets_and_dedup_markers_are_evicted_from_state(spark, folder):
    messages_df = make_messages_df(
        spark,
        [
            message(day, event(day, event_ts=at(days=day)), at(days=day))
            for day in (0, 2, 4)
        ],
    )
    buckets_job = ExpiringBuckets(folder / "buckets")
    dedup_job = ExpiringDedup(folder / "dedup")
    for job in (buckets_job, dedup_job):
        job.replay(messages_df, "arrived_at", folder)
    assert collect_tuples(buckets_job.live.read(), "bucket_start") == [(at(days=4),)]
    assert (0,) not in collect_tuples(dedup_job.ledger.markers(), "event_id")


def test_topic_clock_tracks_slowest_known_partition_across_restarts(spark, folder):
    def advance_clock(*arrivals):
        messages = [
            message(0, None, at(hours=hours), partition)
            for partition, hours in arrivals
        ]
        return TopicClock(folder).advance(make_messages_df(spark, messages))

    assert advance_clock() is None
    assert advance_clock((0, 5), (1, 1), (1, 2)) == advance_clock((0, 9)) == at(hours=2)
    assert advance_clock((1, 4)) == at(hours=4)


def process_one_by_one(spark, create_job, folder, messages):
    topic = FolderTopic(folder / "topic")
    for row in messages:
        topic.publish(make_messages_df(spark, [row]))
        create_job().drain(topic, folder / "progress")
    return create_job().result()


def test_dedup_drops_duplicate_from_lagging_partition(spark, folder):
    arrivals = enumerate([(1, 0), (2, 25), (1, 23)])
    messages = [
        message(n, event(event_id), at(hours=hours), partition=event_id)
        for n, (event_id, hours) in arrivals
    ]
    deduplicated_df = process_one_by_one(
        spark, lambda: ExpiringDedup(folder), folder, messages
    )
    assert_same_rows(deduplicated_df.select("event_id"), [(1,), (2,)])


@pytest.mark.parametrize("last_partition", [0, 2], ids=["known", "new"])
def test_lagging_partition_does_not_split_bucket_lifetime(
    spark, folder, last_partition
):
    messages = [
        message(0, event(1), at()),
        message(1, event(2, event_ts=at(minutes=20)), at(minutes=20), partition=1),
        message(2, event(3), at(minutes=5), last_partition),
    ]
    buckets_df = process_one_by_one(
        spark, lambda: ExpiringBuckets(folder), folder, messages
    )
    assert_same_rows(
        buckets_df.select("bucket_start", "life", "event_count"),
        [(at(), 1, 2), (at(minutes=20), 1, 1)],
    )


def test_events_from_lagging_partition_are_matched_to_confirmations(spark, folder):
    log = FolderTopic(folder / "log", DELIVERY_ATTEMPTS_SCHEMA)
    log.publish(
        make_df(
            spark,
            [(1, 3, at(minutes=6), 200, '{"status":"ok"}', 1)],
            DELIVERY_ATTEMPTS_SCHEMA,
        )
    )
    messages = [
        message(n, event(n), at(minutes=minutes), n % 2)
        for n, minutes in enumerate([0, 60, 5], 1)
    ]
    result_df = process_one_by_one(
        spark,
        lambda: DeliveryConfirmation(folder, log.stream(folder / "progress")),
        folder,
        messages,
    )
    assert_same_rows(
        result_df.select("event_id", "overdue"), [(1, True), (2, True), (3, False)]
    )


def test_approx_audience_is_within_tolerance_for_high_cardinality_window(
    spark, tmp_path
):
    messages = [
        message(n, event(n, user_id=n % 40_000), at(microseconds=n))
        for n in range(50_000)
    ]
    rows = collect_tuples(
        stream_approx_window_audience(
            spark, write_tables(tmp_path, {"change_messages": messages})
        )
    )
    assert len(rows) == 10
    assert all(
        inserts == 50_000 and users == pytest.approx(40_000, rel=0.03)
        for _, inserts, users in rows
    )
