import io
import json
import sys
import time
from collections import defaultdict
from contextlib import nullcontext
from http.client import BadStatusLine
from unittest.mock import MagicMock

import pytest
from pyspark import TaskContext, cloudpickle

from playtide.folders import Folder
from playtide.operators.enrich import enrich
from playtide.plans import load_reference_sql
from playtide.plans.delivery import http_post_best_effort
from playtide.sinks.http import (
    MAX_CONCURRENT_CALLS,
    BestEffortPoster,
    DeliveryError,
    IdempotentSender,
)
from playtide.sinks.receivers import HttpReceiver, Reply, Request, send_requests
from playtide.sinks.stand_ins import FolderReceiver, received_calls, received_events
from playtide.storage.analytics import as_backfilled
from playtide.storage.table import Batch
from playtide.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    make_catalog_df,
    event,
    make_events_df,
    run_sql,
    collect_tuples,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyReceiver:
    """Receiver stub with a different failure mode for each of event IDs 1-5."""

    def connect(self):
        return nullcontext(self.post)

    def post(self, request, timeout):
        assert timeout == 2
        if request.request_key == 1:
            raise TimeoutError
        if request.request_key == 2:
            raise ConnectionResetError
        responses = {
            3: Reply(503, "busy"),
            4: Reply(200, '{"status":"error","last":{"status":"ok"}}'),
            5: Reply(200, ""),
        }
        return responses.get(
            request.request_key, Reply(200, '{"queued": true, "status": "ok"}')
        )


class TaskCrashingReceiver:
    """Receiver wrapper that fails each task's first `doomed_attempts` attempts on their second request group."""

    def __init__(self, receiver, doomed_attempts):
        self.receiver = receiver
        self.doomed_attempts = doomed_attempts
        self.lanes = 0

    def connect(self):
        self.lanes += 1
        assert (
            self.lanes == 1 or TaskContext.get().attemptNumber() >= self.doomed_attempts
        ), "simulated loss"
        return self.receiver.connect()


def enriched_events(spark, event_ids):
    return as_backfilled(
        enrich(make_events_df(spark, map(event, event_ids)), make_catalog_df(spark)),
        at(),
    )


def test_best_effort_poster_logs_all_failures_without_raising(spark, folder):
    call_log = Warehouse(folder).calls
    poster = BestEffortPoster(FlakyReceiver(), call_log, events_per_request=1)
    poster.post(enriched_events(spark, range(1, 7)), Batch("test", 0))
    expected_outcomes = [
        "timeout",
        "timeout",
        "bad_status",
        "error_body",
        "error_body",
        "success",
    ]
    assert_same_rows(
        call_log.read().select("event_id", "verdict"),
        list(enumerate(expected_outcomes, 1)),
    )


def test_poster_skips_empty_and_completed_batches(spark, folder):
    warehouse = Warehouse(folder)
    poster = BestEffortPoster(warehouse.stand_in_receiver, warehouse.calls)
    poster.post(enriched_events(spark, []), Batch("test", 0))
    assert received_calls(spark, warehouse.stand_in_receiver).isEmpty()
    for _ in range(2):
        poster.post(enriched_events(spark, [1, 2]), Batch("test", 1))
        assert warehouse.calls.read().count() == 2
    assert spark.read.parquet(warehouse.stand_in_receiver.path).count() == 1


def test_task_retry_skips_completed_request_groups(spark, folder):
    warehouse = Warehouse(folder)
    receiver = TaskCrashingReceiver(warehouse.stand_in_receiver, doomed_attempts=1)
    poster = BestEffortPoster(receiver, warehouse.calls, events_per_request=1)
    poster.post(enriched_events(spark, range(400)), Batch("test", 0))
    for df in (
        received_events(spark, warehouse.stand_in_receiver),
        warehouse.calls.read(),
    ):
        assert_same_rows(df.select("event_id"), list(zip(range(400))))


def test_poster_stops_after_first_concurrent_requests_all_time_out(spark, folder):
    call_log = Warehouse(folder).calls
    hanging_receiver = FolderReceiver((folder / "hanging").uri, hangs=True)
    poster = BestEffortPoster(hanging_receiver, call_log, events_per_request=1)
    poster.post(enriched_events(spark, range(400)), Batch("test", 0), persevere=False)
    assert received_calls(spark, hanging_receiver).count() == MAX_CONCURRENT_CALLS
    assert (
        collect_tuples(call_log.read(), "verdict")
        == [("timeout",)] * MAX_CONCURRENT_CALLS
    )


def test_poster_sends_all_events_once_if_first_request_group_gets_any_response(
    spark, folder
):
    call_log = Warehouse(folder).calls
    rejecting_receiver = FolderReceiver((folder / "refusing").uri, refuse_every=1)
    poster = BestEffortPoster(rejecting_receiver, call_log, events_per_request=1)
    poster.post(enriched_events(spark, range(400)), Batch("test", 0), persevere=False)
    for df in (received_events(spark, rejecting_receiver), call_log.read()):
        assert_same_rows(df.select("event_id"), list(zip(range(400))))


def test_successful_deliveries_are_not_resent_after_crash(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    warehouse = Warehouse(Folder(session, tmp_path))
    events = enriched_events(session, range(2000))
    with pytest.raises(Exception, match="simulated loss"):
        IdempotentSender(
            TaskCrashingReceiver(warehouse.stand_in_receiver, 99), warehouse.calls
        ).send(events, at())
    assert (
        0
        < IdempotentSender(warehouse.stand_in_receiver, warehouse.calls).send(
            events, at()
        )
        < 2000
    )
    assert_same_rows(
        received_calls(session, warehouse.stand_in_receiver).select("request_key"),
        list(zip(range(2000))),
    )


def test_slow_requests_time_out_without_blocking_others():
    def post(request, timeout):
        time.sleep(float(request.body))
        return Reply(200, "")

    start_time = time.monotonic()
    batches = list(
        send_requests(
            post,
            [Request("", 0, 1, seconds) for seconds in ("0", "0.7", "6", "0")],
            0.5,
            at_once=3,
        )
    )
    assert [[outcome.http_status for outcome in batch] for batch in batches] == [
        [200, None, None],
        [200],
    ]
    assert time.monotonic() - start_time < 3


def test_best_effort_post_sends_each_streamed_event_once_within_batch_size_limit(
    spark, awkward_dir
):
    rows = collect_tuples(http_post_best_effort(spark, awkward_dir))
    expected = run_sql(awkward_dir, load_reference_sql("backfill_gaps_after_stream"))
    expected_rows = collect_tuples(
        expected, "event_id", "content_id", "engagement_pct", "writer"
    )
    assert_same_rows(
        [row[:3] for row in rows],
        [row[:3] for row in expected_rows if row[3] == "stream"],
    )

    event_ids_by_request = defaultdict(list)
    for event_id, _, _, *request in rows:
        event_ids_by_request[tuple(request)].append(event_id)
    assert len(event_ids_by_request) > 1
    for (key, size, outcome), event_ids in event_ids_by_request.items():
        assert key == min(event_ids) and size == len(event_ids) <= 500
        assert outcome == ("sent" if key % 10 else "failed")


def test_retry_after_partial_failure_sends_only_failed_events(spark, folder):
    receiver = FolderReceiver((folder / "receiver").uri, refuse_every=10)
    sender = IdempotentSender(receiver, Warehouse(folder).calls)
    events = enriched_events(spark, [9, 10, 11])
    with pytest.raises(DeliveryError, match="1 of 3"):
        sender.send(events, at())
    assert sender.send(events, at()) == 1
    assert sender.send(events, at(hours=24, microseconds=-1)) == 0
    calls = collect_tuples(spark.read.parquet(receiver.path), "body")
    assert sorted(json.loads(body)["event_id"] for (body,) in calls) == [9, 10, 10, 11]


def test_delivery_record_expires_after_24_hours(spark, folder):
    warehouse = Warehouse(folder)
    sender = IdempotentSender(warehouse.stand_in_receiver, warehouse.calls)
    events = enriched_events(spark, [1])
    assert (sender.send(events, at()), sender.send(events, at(hours=24))) == (1, 1)
    assert collect_tuples(warehouse.calls.read(), "attempted_at") == [(at(hours=24),)]


@pytest.fixture
def connections(monkeypatch):
    """Replace the HTTPConnection class with a mock."""
    monkeypatch.setattr(
        "playtide.sinks.receivers.HTTPConnection", mock_connection_cls := MagicMock()
    )
    return mock_connection_cls


def make_response(status, body):
    stream = io.BytesIO(body)
    stream.status = status
    return stream


def test_http_receiver_posts_json_with_idempotency_key_and_reuses_connection(
    connections,
):
    connections().getresponse.side_effect = [
        make_response(200, b'{"status":"ok"}'),
        make_response(429, b"slow"),
        BadStatusLine("?"),
    ]
    connections.reset_mock()
    request = Request("5", 5, 2, '{"device":"é"}')
    with HttpReceiver("http://receiver.invalid/in?v=1").connect() as post:
        assert post(request, 3.0) == Reply(200, '{"status":"ok"}')
        assert post(request, 3.0) == Reply(429, "slow")
        with pytest.raises(OSError):
            post(request, 3.0)
    connections.assert_called_once_with("receiver.invalid", timeout=3.0)
    headers = {
        "Content-Type": "application/json",
        "Idempotency-Key": "5",
        "Delivery-Attempt": "2",
    }
    connections().request.assert_called_with(
        "POST", "/in?v=1", request.body.encode(), headers
    )


def test_slow_response_body_times_out(connections):
    class InfiniteResponse(io.BytesIO):
        def read1(self):
            time.sleep(0.02)
            return b" "

    connections().getresponse.return_value = InfiniteResponse()
    with HttpReceiver("http://receiver.invalid/in").connect() as post, pytest.raises(
        TimeoutError
    ):
        post(Request("5", 5, 1, "{}"), 0.1)


def test_http_receiver_runs_in_spark_tasks(spark, folder):
    call_log = Warehouse(folder).calls
    BestEffortPoster(HttpReceiver("nowhere://receiver"), call_log).post(
        enriched_events(spark, [1]), Batch("test", 0)
    )
    assert collect_tuples(call_log.read(), "http_status") == [(None,)]
