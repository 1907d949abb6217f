from collections import Counter

import pytest

from playtide.jobs.backfill import Backfill
from playtide.plans import load_reference_sql
from playtide.plans.backfills import backfill_during_stream
from playtide.schemas import CARRIED_COUNTERS_SCHEMA
from playtide.sinks.stand_ins import stored_entries
from playtide.storage.destinations import Destinations
from playtide.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    make_catalog_df,
    event,
    make_events_df,
    make_df,
    run_sql,
    collect_tuples,
)

HISTORY = [
    event(1, event_ts=at(microseconds=-1)),
    event(2, event_ts=at(minutes=30)),
    event(3, event_ts=at()),
    event(4, event_ts=at(hours=1)),
]
RUN_AT = at(days=1)


def backfill(
    warehouse, run_at=RUN_AT, start="2026-01-08T09:00:00", end="2026-01-08T10:00:00"
):
    spark = warehouse.folder.spark
    job = Backfill(
        warehouse.ledger,
        Destinations(warehouse.analytics, warehouse.views, warehouse.stand_in_store),
    )
    return job.run_range(
        make_events_df(spark, HISTORY), make_catalog_df(spark), start, end, run_at
    )


def assert_backfilled_once(spark, warehouse):
    assert_same_rows(warehouse.analytics.events().select("event_id"), [(2,), (3,)])
    assert collect_tuples(
        warehouse.views.contents.read().select("counter", "latest.event_id")
    ) == [(2, 3)]
    buckets = warehouse.views.buckets.read().select("bucket_start", "event_count")
    assert_same_rows(buckets, [(at(), 1), (at(hours=0.5), 1)])
    assert ("content:count:1", "", "2", None) in collect_tuples(
        stored_entries(spark, warehouse.stand_in_store, RUN_AT)
    )


def test_range_start_is_inclusive_and_rerun_is_noop(spark, folder):
    warehouse = Warehouse(folder)
    assert backfill(warehouse) == 2
    versions = [
        table.snapshot().version
        for table in (warehouse.analytics, warehouse.views.contents)
    ]
    assert backfill(warehouse) == 0
    assert versions == [
        table.snapshot().version
        for table in (warehouse.analytics, warehouse.views.contents)
    ]
    assert_backfilled_once(spark, warehouse)


@pytest.mark.parametrize(
    "failing_table",
    [lambda w: w.ledger.table, lambda w: w.views.buckets, lambda w: w.analytics],
    ids=["ledger", "buckets", "analytics"],
)
def test_rerun_completes_interrupted_backfill(spark, folder, failing_table):
    def crash(*args, **kwargs):
        raise OSError("simulated crash")

    failing_warehouse = Warehouse(folder)
    failing_table(failing_warehouse)._commit = crash
    with pytest.raises(OSError, match="simulated crash"):
        backfill(failing_warehouse)
    assert backfill(Warehouse(folder), at(days=1, minutes=5)) == 2
    assert_backfilled_once(spark, Warehouse(folder))


def test_overlapping_ranges_increment_carried_counters_once(spark, folder):
    warehouse = Warehouse(folder)
    for _ in range(2):
        warehouse.views.carry_over(
            make_df(spark, [(1, 2**40)], CARRIED_COUNTERS_SCHEMA)
        )
    assert (
        backfill(warehouse),
        backfill(warehouse, start="2026-01-08", end="2026-01-09"),
    ) == (2, 2)
    assert collect_tuples(warehouse.views.contents.read(), "counter") == [(2**40 + 4,)]


def test_ledger_stores_only_ids_for_backfilled_events(folder):
    warehouse = Warehouse(folder)
    backfill(warehouse)
    assert_same_rows(
        warehouse.ledger.table.read().select("event_id", "content_id"),
        [(2, None), (3, None)],
    )


def test_rejects_reversed_range(folder):
    with pytest.raises(ValueError):
        backfill(Warehouse(folder), start="2026-01-09", end="2026-01-08")


def test_concurrent_backfill_and_stream_store_and_count_each_event_once(
    spark, awkward_dir
):
    def load_events_by_id(query_name):
        rows = collect_tuples(
            run_sql(awkward_dir, load_reference_sql(query_name)),
            "event_id",
            "content_id",
            "duration_ms",
        )
        return {event_id: tuple(values) for event_id, *values in rows}

    events_by_writer = {
        "stream": load_events_by_id("dedup_first_arrival"),
        "backfill": load_events_by_id("enrich_full_history"),
    }
    rows = collect_tuples(backfill_during_stream(spark, awkward_dir))
    assert sorted(row[0] for row in rows) == sorted(
        events_by_writer["stream"] | events_by_writer["backfill"]
    )
    counts_by_content = Counter(row[3] for row in rows)
    for event_id, offered_by, writer, content_id, duration_ms, counter in rows:
        writers = [
            name for name, events in events_by_writer.items() if event_id in events
        ]
        assert offered_by == ("both" if len(writers) == 2 else writers[0])
        assert (content_id, duration_ms) == events_by_writer[writer][event_id]
        assert counter == counts_by_content[content_id]
