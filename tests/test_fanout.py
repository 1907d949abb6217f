import json
import threading
from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException

from playtide.plans.serving import stream_serving_latency
from playtide.sinks.http import IdempotentSender
from playtide.sinks.stand_ins import (
    FolderReceiver,
    FolderStore,
    received_calls,
    received_events,
    stored_entries,
)
from playtide.sources.topics import (
    EARLIEST,
    LATEST,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
)
from playtide.storage.warehouse import Warehouse
from playtide.streaming.fanout import FanOut
from playtide.streaming.ingest import Ingest
from playtide.streaming.monitor import ServingMonitor
from tests.support import (
    assert_same_rows,
    at,
    make_catalog_df,
    envelope,
    event,
    make_df,
    message,
    make_messages_df,
    collect_tuples,
)

FIRST_BATCH = [
    message(0, event(1, 1, event_ts=at(minutes=5))),
    message(1, event(1, 2), at(seconds=1)),
    message(2, envelope(event(1, 2), "u"), at(seconds=2)),
    # Deliberately truncated JSON.
    message(3, '{"op":"c","aft', at(seconds=3)),
]
SECOND_BATCH = [
    message(4, event(1, 1), at(minutes=6)),
    message(5, event(2, 1, event_ts=at(minutes=1), duration_ms=None), at(minutes=7)),
]


@dataclass
class FanOutHarness:
    warehouse: Warehouse
    topic: FolderTopic

    def job(self, store=None, receiver=None, **options) -> FanOut:
        warehouse = Warehouse(self.warehouse.folder)
        store = store or warehouse.stand_in_store
        receiver = receiver or warehouse.stand_in_receiver
        return FanOut.into(
            warehouse,
            lambda: make_catalog_df(warehouse.folder.spark),
            store,
            receiver,
            **options
        )

    def run(self, job, messages=(), starting=EARLIEST):
        if messages:
            self.topic.publish(make_messages_df(self.topic.folder.spark, messages))
        job.drain(self.topic, self.warehouse.folder / "progress", starting)


@pytest.fixture
def setup(folder):
    return FanOutHarness(Warehouse(folder), FolderTopic(folder / "topic"))


def assert_delivered_once(spark, warehouse):
    assert_same_rows(
        warehouse.analytics.events().select("event_id", "content_id"),
        [(1, 1), (1, 2), (1, 1), (2, 1)],
    )
    assert collect_tuples(warehouse.quarantine.read(), "topic_offset", "reason") == [
        (3, "not_object")
    ]
    assert_same_rows(
        received_events(spark, warehouse.stand_in_receiver).select("event_id"),
        [(1,), (2,)],
    )

    entries = {
        key: rest
        for key, *rest in collect_tuples(
            stored_entries(spark, warehouse.stand_in_store, at(minutes=8))
        )
    }
    _, payload, expires_at = entries.pop("content:last:1")
    assert expires_at == at(minutes=67)
    assert json.loads(payload) == {
        "event_id": 2,
        "content_id": 1,
        "user_id": 7,
        "event_type": "play",
        "event_ts": "2026-01-08 09:01:00.000000",
        "duration_ms": None,
        "device": "web",
        "content_type": "video",
        "length_seconds": 300,
        "engagement_seconds": None,
        "engagement_pct": None,
    }
    assert entries == {
        "content:count:1": ["", "2", None],
        "top:content:bucket:202601080905": ["1", "1", at(minutes=15)],
        "top:content:bucket:202601080901": ["1", "1", at(minutes=22)],
    }


@pytest.mark.parametrize(
    "failing_table",
    [
        lambda job: job.analytics,
        lambda job: job.ledger.table,
        lambda job: job.views.buckets,
        lambda job: job.outbox.poster.log,
        lambda job: job.outbox.held,
    ],
    ids=["analytics", "ledger", "buckets", "call log", "outbox"],
)
def test_restart_after_failure_between_sinks_delivers_exactly_once(
    spark, setup, failing_table
):
    def fail_commit(*args, **kwargs):
        raise OSError("simulated crash")

    setup.run(setup.job(), FIRST_BATCH)
    failing_job = setup.job()
    failing_table(failing_job)._commit = fail_commit
    with pytest.raises((StreamingQueryException, OSError), match="simulated crash"):
        setup.run(failing_job, SECOND_BATCH)
    setup.run(setup.job())
    assert_delivered_once(spark, setup.warehouse)


def test_store_error_fails_job_before_http_delivery(spark, setup):
    with pytest.raises(StreamingQueryException):
        setup.run(
            setup.job(store=FolderStore("unreachable://store")),
            FIRST_BATCH + SECOND_BATCH,
        )
    assert received_calls(spark, setup.warehouse.stand_in_receiver).isEmpty()
    setup.run(setup.job())
    assert_delivered_once(spark, setup.warehouse)


def test_receiver_errors_are_logged_and_duplicate_only_batch_sends_no_request(
    spark, setup
):
    receiver = FolderReceiver(setup.warehouse.stand_in_receiver.path, refuse_every=1)
    job = setup.job(receiver=receiver)
    setup.run(job, FIRST_BATCH)
    setup.run(job, SECOND_BATCH[:1])
    assert collect_tuples(setup.warehouse.calls.read(), "event_id", "verdict") == [
        (1, "error_body")
    ]
    assert received_calls(spark, receiver).count() == 1

    sender = IdempotentSender(setup.warehouse.stand_in_receiver, setup.warehouse.calls)
    assert [job.outbox.resend(sender, at(hours=25)) for _ in range(2)] == [1, 0]
    assert job.outbox.pending().isEmpty()


def test_stalled_delivery_does_not_block_micro_batches(spark, setup):
    job, unblocked = setup.job(), threading.Event()
    original_deliver = job.outbox.deliver
    job.outbox.deliver = lambda: unblocked.wait(300) and original_deliver()
    with job.running(setup.topic, setup.warehouse.folder / "progress") as query:
        for messages in (FIRST_BATCH, SECOND_BATCH):
            setup.topic.publish(make_messages_df(spark, messages))
            query.processAllAvailable()
        pending = collect_tuples(job.outbox.pending(), "event_id")
        unblocked.set()
    assert sorted(pending) == [(1,), (2,)]
    assert_delivered_once(spark, setup.warehouse)


def test_pending_events_are_delivered_once_after_outage(spark, setup, folder):
    hanging_receiver = FolderReceiver((folder / "hanging").uri, hangs=True)
    setup.run(
        setup.job(receiver=hanging_receiver, retrying=True), FIRST_BATCH + SECOND_BATCH
    )
    assert received_calls(spark, hanging_receiver).count() == 1
    for _ in range(2):
        setup.run(setup.job(retrying=True))
    assert_delivered_once(spark, setup.warehouse)


def test_deduplication_markers_are_retained_for_lagging_partition(spark, setup):
    for offset, (event_id, hours) in enumerate([(1, 0), (2, 25), (1, 23)]):
        setup.run(
            setup.job(),
            [message(offset, event(event_id), at(hours=hours), partition=event_id)],
        )
    assert collect_tuples(setup.warehouse.views.contents.read(), "counter") == [(2,)]


def test_latency_plan_consumes_all_messages_in_multiple_batches(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    metrics = stream_serving_latency(spark, str(data_dir))
    metrics = sorted(
        collect_tuples(metrics, "batch_number", "messages", "backlog_messages")
    )
    total = spark.read.parquet(str(data_dir / "change_messages.parquet")).count()
    assert (
        sum(row[1] for row in metrics) == total
        and max(row[1] for row in metrics) < 0.6 * total
    )
    assert metrics[-1][2] == 0


def test_monitor_records_backlog_and_latency_per_batch(spark, setup, folder):
    setup.topic = FolderTopic(setup.topic.folder, options={"maxFilesPerTrigger": "1"})
    for messages in (FIRST_BATCH, SECOND_BATCH):
        setup.topic.publish(make_messages_df(spark, messages).coalesce(1))
    monitor = ServingMonitor(folder / "latency", setup.topic)
    setup.run(setup.job(monitor=monitor))
    metrics = monitor.readings.read()
    assert_same_rows(
        metrics.select("batch_number", "messages", "backlog_messages"),
        [(0, 4, 2), (1, 2, 0)],
    )
    for delay, target_met in collect_tuples(metrics, "max_delay_seconds", "target_met"):
        assert delay > 0 and target_met == (delay < 5)


@pytest.mark.parametrize(
    ("history", "expected"), [([], [(2,)]), ([message(0, event(1))], [(2,)])]
)
def test_latest_starting_offset_skips_only_messages_before_first_run(
    spark, setup, history, expected
):
    job = Ingest(
        lambda: make_catalog_df(spark),
        setup.warehouse.analytics,
        setup.warehouse.quarantine,
    )
    setup.run(job, history, LATEST)
    setup.run(job, [message(1, event(2))], LATEST)
    setup.run(job, starting=EARLIEST)
    assert collect_tuples(setup.warehouse.analytics.events(), "event_id") == expected


def test_kafka_reader_options_and_record_mapping(spark):
    topic = KafkaTopic(spark, "broker:9092", "changes", {"maxOffsetsPerTrigger": "10"})
    assert topic.reader_options(startingOffsets=LATEST) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "changes",
        "maxOffsetsPerTrigger": "10",
        "startingOffsets": "latest",
    }
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = make_df(spark, [(b"k", b"v", 3, 42, at())], schema)
    assert collect_tuples(from_kafka_records(records)) == [
        (42, 3, at(), b"k", b"v", at())
    ]
