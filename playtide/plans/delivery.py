"""Plans that send events to the external receiver and report on delivery status."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.operators.deliveries import SUCCESS
from playtide.operators.enrich import enrich
from playtide.plans import EXPORTED_AT
from playtide.reports.delivery import hourly_health, unacknowledged_events
from playtide.runtime import materialize, create_work_folder
from playtide.schemas import DELIVERY_ATTEMPTS_SCHEMA
from playtide.sinks.http import BestEffortPoster, DeliveryError, IdempotentSender
from playtide.sinks.stand_ins import FolderReceiver, received_calls, received_events
from playtide.sources.dataset import Dataset
from playtide.sources.replay import compute_split_points, publish_slices
from playtide.sources.topics import FolderTopic
from playtide.storage.table import Batch
from playtide.storage.warehouse import Warehouse
from playtide.streaming.confirmation import DeliveryConfirmation

log = logging.getLogger(__name__)

# The fake receiver rejects about one in this many first attempts, matching the real receiver's failure rate.
REFUSE_EVERY = 10


def http_post_best_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post all streamed events in batches to a flaky fake receiver, and return received events with request outcomes."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "post"))
    receiver = FolderReceiver((warehouse.folder / "receiver").uri, REFUSE_EVERY)
    events = enrich(materialize(dataset.streamed_events()), dataset.catalog())
    BestEffortPoster(receiver, warehouse.calls).post(events, Batch("archive", 0))

    outcome = (
        F.when(F.col("verdict") == SUCCESS, "sent").otherwise("failed").alias("outcome")
    )
    outcomes = warehouse.calls.read().select("request_id", outcome).distinct()
    received = received_events(spark, receiver).join(outcomes, "request_id")
    return received.select(
        "event_id",
        "content_id",
        "engagement_pct",
        "request_key",
        "request_size",
        "outcome",
    )


def http_send_idempotent(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = EXPORTED_AT,
    max_runs: int = 5,
) -> DataFrame:
    """Send undelivered events individually to a flaky fake receiver, retry failed runs, and count calls per event."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "send"))
    receiver = FolderReceiver((warehouse.folder / "receiver").uri, REFUSE_EVERY)
    sender = IdempotentSender(receiver, warehouse.calls)
    sender.adopt(dataset.delivery_attempts(), run_at)
    events = enrich(materialize(dataset.streamed_events()), dataset.catalog())
    for run in range(1, max_runs + 1):
        try:
            sender.send(events, run_at)
            break
        except DeliveryError as error:
            if run == max_runs:
                raise
            log.warning("Run %d failed and is repeated: %s", run, error)

    call_counts = (
        received_calls(spark, receiver)
        .groupBy(F.col("request_key").alias("event_id"))
        .count()
    )
    return events.join(call_counts, "event_id", "left").select(
        "event_id",
        F.when(F.col("count").isNull(), "skipped").otherwise("sent").alias("outcome"),
        F.coalesce("count", F.lit(0)).cast("int").alias("calls"),
    )


def delivery_retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed events that the receiver never acknowledged, with their most recent error."""
    dataset = Dataset(spark, data_dir)
    return unacknowledged_events(
        dataset.streamed_events(values=()), dataset.delivery_attempts()
    )


def delivery_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the receiver's failures, latency and duplicate deliveries per hour."""
    return hourly_health(Dataset(spark, data_dir).delivery_attempts())


def stream_delivery_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and the delivery log together, flagging events not acknowledged within ten minutes."""
    dataset = Dataset(spark, data_dir)
    work_folder = create_work_folder(spark, "confirmation")
    with work_folder.new_child("inputs") as input_folder:
        events_topic = FolderTopic(input_folder / "topic")
        attempts_topic = FolderTopic(
            input_folder / "attempts", DELIVERY_ATTEMPTS_SCHEMA
        )
        checkpoint_folder = work_folder / "progress"
        job = DeliveryConfirmation(
            work_folder, attempts_topic.stream(checkpoint_folder)
        )
        split_points = compute_split_points(dataset.messages(), "arrived_at")
        message_slices = publish_slices(
            dataset.messages(), "arrived_at", split_points, events_topic
        )
        attempt_slices = publish_slices(
            dataset.delivery_attempts(), "attempted_at", split_points, attempts_topic
        )
        for _ in zip(message_slices, attempt_slices, strict=True):
            job.drain(events_topic, checkpoint_folder)
    return job.result()
