"""Post enriched events to an external HTTP receiver from the executors.

Spark builds the request bodies and classifies the responses; Python only makes the HTTP calls. Requests
are grouped into hash buckets ("lanes"), and each task journals a lane's responses as soon as it finishes.
Task retries and job reruns skip journaled lanes. Only in-flight requests are resent, with the same idempotency keys.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtide import settings
from playtide.folders import Folder, OwnedFolder
from playtide.functions.arithmetic import truncating_div
from playtide.functions.clock import timestamp_literal, is_within_ttl
from playtide.functions.payloads import event_payload
from playtide.operators.deliveries import SUCCESS, successes, with_verdict
from playtide.runtime import cached, collect_scalars, get_shuffle_partitions
from playtide.sinks.receivers import Outcome, Receiver, Request, send_requests
from playtide.sinks.task_files import is_recorded, recording
from playtide.sinks.tasks import map_in_arrow
from playtide.storage.table import Batch, Table

# One row per event per HTTP call. `request_key` is the smallest event ID in the request.
CALL_LOG_SCHEMA = (
    "event_id bigint, arrived_at timestamp, request_id string, request_key bigint, attempt int, "
    "attempted_at timestamp, http_status int, latency_ms int, verdict string"
)

# One row per HTTP call, with timestamps in epoch microseconds.
_JOURNAL_SCHEMA = (
    "request_id string, request_key bigint, attempt int, attempted bigint, event_ids array<bigint>, "
    "arrivals array<bigint>, http_status int, response_body string, latency_ms int"
)

# Target lane sizes for batched and single-event requests, and the concurrency limit per task.
REQUESTS_PER_LANE, SINGLES_PER_LANE = 16, 512
MAX_CONCURRENT_CALLS = 8


class DeliveryError(RuntimeError):
    """Raised when some events aren't acknowledged. Successes are logged, so a rerun sends only the rest."""


@dataclass(frozen=True)
class BestEffortPoster:
    """Posts events in JSON arrays. Failures are logged, but never retried or raised."""

    receiver: Receiver
    log: Table
    events_per_request: int = settings.EVENTS_PER_REQUEST
    timeout: timedelta = settings.BATCH_REQUEST_TIMEOUT

    def post(self, events: DataFrame, batch: Batch, persevere: bool = True) -> None:
        """Post enriched events, which must include `arrived_at`, unless the batch is already logged.

        An optional `attempts` column counts previous attempts. If `persevere` is false, a task stops once an
        entire group of concurrent requests gets no response, and its unsent events are not logged. One lane
        is also sent first as a probe; if it gets no response, the other requests are neither built nor sent.
        """
        if self.log.has(batch) or not (count := events.count()):
            return
        num_lanes = math.ceil(count / (self.events_per_request * REQUESTS_PER_LANE))
        requests = self._array_requests(events, num_lanes)
        probe = num_lanes > 1 and not persevere
        _call_and_log(
            requests,
            self.receiver,
            self.timeout,
            F.current_timestamp(),
            self.log,
            batch,
            persevere,
            probe,
        )

    def _array_requests(self, events: DataFrame, num_lanes: int) -> DataFrame:
        """Batch events into JSON array requests deterministically, so a rerun builds the same requests."""
        item = F.struct(
            "event_id",
            F.unix_micros("arrived_at").alias("arrival"),
            event_payload().alias("payload"),
        )
        attempts = (
            F.col("attempts") if "attempts" in events.columns else F.lit(0)
        ).alias("attempts")
        index = (
            F.row_number().over(
                Window.partitionBy("lane").orderBy("item.event_id", "item.arrival")
            )
            - 1
        )
        chunks = (
            _repartition_by_lane(
                events.select("event_id", item.alias("item"), attempts), num_lanes
            )
            .withColumn("chunk", truncating_div(index, self.events_per_request))
            .groupBy("lane", "chunk")
            .agg(
                F.sort_array(F.collect_list("item")).alias("items"),
                (F.max("attempts") + 1).alias("attempt"),
            )
        )
        return chunks.select(
            "lane",
            F.sha1(F.concat("items.event_id", "items.arrival").cast("string")).alias(
                "request_id"
            ),
            F.col("items")[0]["event_id"].alias("request_key"),
            "attempt",
            F.concat(F.lit("["), F.array_join("items.payload", ","), F.lit("]")).alias(
                "body"
            ),
            F.col("items.event_id").alias("event_ids"),
            F.col("items.arrival").alias("arrivals"),
        )


@dataclass(frozen=True)
class IdempotentSender:
    """Sends one event per request, skipping events acknowledged in the last 24 hours."""

    receiver: Receiver
    log: Table
    timeout: timedelta = settings.SINGLE_REQUEST_TIMEOUT

    def adopt(self, attempts: DataFrame, as_of: datetime) -> None:
        """Import unexpired successful deliveries from another sender's attempt log."""
        unexpired = successes(
            attempts.where(is_within_ttl("attempted_at", settings.DELIVERY_TTL, as_of))
        )
        log_rows = unexpired.withColumn("verdict", F.lit(SUCCESS))
        self.log.append(
            log_rows.unionByName(self.log.scan([]), allowMissingColumns=True)
        )

    def history(self, as_of: datetime) -> DataFrame:
        """Return the `delivered` status and `attempts` count for each event attempted in the last 24 hours."""
        return (
            self.log.read()
            .where(is_within_ttl("attempted_at", settings.DELIVERY_TTL, as_of))
            .groupBy("event_id")
            .agg(
                F.bool_or(F.col("verdict") == SUCCESS).alias("delivered"),
                F.max("attempt").alias("attempts"),
            )
        )

    def send(self, events: DataFrame, run_at: datetime) -> int:
        """Send already deduplicated, enriched events and return the request count; raise if any request fails."""
        self.log.expire(run_at - settings.DELIVERY_TTL)
        log_interrupted_calls(self.log, self.log.next_batch("sender"))
        pending = events.join(self.history(run_at), "event_id", "left").where(
            ~F.coalesce("delivered", F.lit(False))
        )
        batch = self.log.next_batch("sender")
        with cached(
            pending.select("event_id", "attempts", event_payload().alias("body"))
        ) as pending:
            if not (count := pending.count()):
                return 0
            requests = _repartition_by_lane(
                pending, math.ceil(count / SINGLES_PER_LANE)
            ).select(
                "lane",
                F.col("event_id").cast("string").alias("request_id"),
                F.col("event_id").alias("request_key"),
                (F.coalesce("attempts", F.lit(0)) + 1).alias("attempt"),
                "body",
                F.array("event_id").alias("event_ids"),
                F.array().cast("array<bigint>").alias("arrivals"),
            )
            _call_and_log(
                requests,
                self.receiver,
                self.timeout,
                timestamp_literal(run_at),
                self.log,
                batch,
                persevere=True,
            )
        if (
            failed := self.log.written_by(self.log.snapshot().receipt(batch))
            .where(F.col("verdict") != SUCCESS)
            .count()
        ):
            raise DeliveryError(f"{failed} of {count} events were not acknowledged.")
        return count


def log_interrupted_calls(log: Table, batch: Batch) -> None:
    """If the batch was interrupted, commit its journaled responses to the log."""
    if not log.has(batch) and (journal := _find_existing_journal(log, batch)):
        _append_journal_to_log(journal, log, batch)


def _repartition_by_lane(events: DataFrame, num_lanes: int) -> DataFrame:
    with_lane = events.withColumn(
        "lane", F.pmod(F.xxhash64("event_id"), F.lit(num_lanes))
    )
    return with_lane.repartition(
        min(2 * num_lanes - 1, get_shuffle_partitions(events.sparkSession)), "lane"
    )


def _call_and_log(
    requests: DataFrame,
    receiver: Receiver,
    timeout: timedelta,
    attempted_at: Column,
    log: Table,
    batch: Batch,
    persevere: bool,
    probe: bool = False,
) -> None:
    journal = _find_existing_journal(log, batch) or _journals(log, batch).new_child(
        str(batch.number)
    )
    journal.create()
    uri = journal.uri
    timeout_s = timeout.total_seconds()
    schema = to_arrow_schema(StructType.fromDDL(_JOURNAL_SCHEMA))

    def send_lane(name: str, rows: list[dict]) -> tuple[bool, bool]:
        """Send and journal one lane. Return whether to continue and whether the receiver never responded."""
        outcomes: list[Outcome] = []
        with receiver.connect() as post:
            lane_requests = [
                Request(*(row[field] for field in Request._fields)) for row in rows
            ]
            for group_outcomes in send_requests(
                post, lane_requests, timeout_s, MAX_CONCURRENT_CALLS
            ):
                outcomes += group_outcomes
                if not (
                    should_continue := persevere
                    or any(outcome.http_status for outcome in group_outcomes)
                ):
                    break
        with recording(uri, name) as write:
            write(
                pa.RecordBatch.from_pylist(
                    [row | outcome._asdict() for row, outcome in zip(rows, outcomes)],
                    schema,
                )
            )
        return should_continue, not any(outcome.http_status for outcome in outcomes)

    def send_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in pa.table(batch).to_batches(64)
            for row in chunk.to_pylist()
        )
        should_continue, unresponsive = True, False
        for lane, lane_rows in groupby(rows, lambda row: row["lane"]):
            if should_continue and not is_recorded(uri, f"lane-{lane}"):
                should_continue, unresponsive = send_lane(
                    f"lane-{lane}", list(lane_rows)
                )
            yield pa.record_batch({"silent": [unresponsive]})

    ordered = requests.withColumn(
        "attempted", F.unix_micros(attempted_at)
    ).sortWithinPartitions("lane", "request_key")
    for subset in (
        (ordered.where("lane = 0"), ordered.where("lane != 0")) if probe else (ordered,)
    ):
        if collect_scalars(
            map_in_arrow(subset, send_partition, "silent boolean"), F.bool_or("silent")
        )[0]:
            break
    _append_journal_to_log(journal, log, batch)
    if isinstance(journal, OwnedFolder):
        journal.discard()


def _journals(log: Table, batch: Batch) -> Folder:
    return log.folder / "_journals" / batch.writer


def _find_existing_journal(log: Table, batch: Batch) -> Folder | None:
    journals = (
        _journals(log, batch).subfolders() if _journals(log, batch).exists() else []
    )
    return next(
        (
            journal
            for journal in journals
            if journal.name.startswith(f"{batch.number}-")
        ),
        None,
    )


def _append_journal_to_log(journal: Folder, log: Table, batch: Batch) -> None:
    calls = with_verdict(log.spark.read.schema(_JOURNAL_SCHEMA).parquet(journal.path))
    events = calls.select(
        "*",
        F.inline(F.arrays_zip("event_ids", "arrivals")).alias("event_id", "arrival"),
    )
    timestamps = {
        "arrived_at": F.timestamp_micros("arrival"),
        "attempted_at": F.timestamp_micros("attempted"),
    }
    log.append(events.withColumns(timestamps), batch)
