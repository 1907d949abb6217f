"""Latency and backlog monitoring for the fan-out job."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.functions.clock import epoch_micros, timestamp_literal
from playtide.runtime import collect_scalars
from playtide.settings import FRESHNESS_TARGET
from playtide.sources.topics import Topic
from playtide.storage.table import Batch, Table

log = logging.getLogger(__name__)


class ServingMonitor:
    """Records one row of metrics per batch and logs a warning when the freshness target is missed.

    A message's delay is measured from when it became readable until its batch was written to the
    serving store. The backlog is the number of newer messages pending when the batch finished.
    """

    def __init__(self, folder: Folder, topic: Topic):
        self.topic = topic
        self.readings = Table(
            folder,
            "batch_number bigint, served_at timestamp, messages bigint, backlog_messages bigint, "
            "p50_delay_seconds double, p99_delay_seconds double, max_delay_seconds double, "
            "over_target bigint, target_met boolean",
        )

    def record(self, messages: DataFrame, batch: Batch, served_at: datetime) -> None:
        oldest, newest = collect_scalars(
            messages, F.min("enqueued_at"), F.max("enqueued_at")
        )
        backlog = self.topic.count_after(newest)
        delay_seconds = (epoch_micros(served_at) - F.unix_micros("enqueued_at")) / 1e6
        over_target_count = F.count_if(
            delay_seconds >= FRESHNESS_TARGET.total_seconds()
        )
        metrics = messages.agg(
            F.lit(batch.number).alias("batch_number"),
            timestamp_literal(served_at).alias("served_at"),
            F.count("*").alias("messages"),
            F.lit(backlog).alias("backlog_messages"),
            F.percentile_approx(delay_seconds, 0.5).alias("p50_delay_seconds"),
            F.percentile_approx(delay_seconds, 0.99).alias("p99_delay_seconds"),
            F.max(delay_seconds).alias("max_delay_seconds"),
            over_target_count.alias("over_target"),
            (over_target_count == 0).alias("target_met"),
        )
        self.readings.append(metrics, batch)
        if served_at - oldest >= FRESHNESS_TARGET:
            log.warning(
                "Batch %d was served after %s; %d messages wait.",
                batch.number,
                served_at - oldest,
                backlog,
            )
