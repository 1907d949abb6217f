"""Test that ID sets that grow with the history are not collected on the driver for broadcast. All rows are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.jobs.backfill import Backfill
from playtide.jobs.purge import purge_users
from playtide.operators.buckets import bucket_writes
from playtide.operators.enrich import with_content
from playtide.operators.joins import semi_join_on_keys
from playtide.runtime import materialize
from playtide.storage.analytics import as_backfilled
from playtide.storage.destinations import Destinations
from playtide.storage.table import Batch, Table
from playtide.storage.warehouse import Warehouse
from tests.support import at, make_catalog_df, event, make_events_df

EVENT_COUNT = 40_000


@pytest.fixture
def session(spark):
    """Create a session whose broadcast threshold is a third of the raw size of the history's event IDs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 8 * EVENT_COUNT // 3)
    return session


@pytest.fixture
def warehouse(session, tmp_path):
    return Warehouse(Folder(session, tmp_path))


@pytest.fixture
def history(session):
    ids = session.range(EVENT_COUNT).toDF("event_id")
    return as_backfilled(
        materialize(
            ids.crossJoin(make_events_df(session, [event(0)]).drop("event_id"))
        ),
        at(),
    )


@pytest.fixture
def broadcast_keys(monkeypatch):
    """Record the broadcast join keys in the physical plan of every table write."""
    keys, original_write = set(), Table.write

    def recording_write(table, df, *args, **kwargs):
        keys.update(re.findall(r"(\w+)#", "".join(find_broadcast_joins(df))))
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "write", recording_write)
    return keys


def find_broadcast_joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "BroadcastHashJoin" in line]


def test_large_claim_resolves_conflict_and_joins_events_without_broadcast(
    warehouse, history, monkeypatch
):
    ledger = warehouse.stored_ids
    concurrent_ledger = Warehouse(warehouse.folder).stored_ids
    original_write = ledger.table.write

    def write_after_concurrent_claim(*args, **kwargs):
        concurrent_ledger.claim_events(
            history.filter("event_id % 2 = 0"), Batch("stream", 0)
        )
        return original_write(*args, **kwargs)

    monkeypatch.setattr(ledger.table, "write", write_after_concurrent_claim)
    claimed_df = (
        ledger.claim_events(history, Batch("backfill", 0)).filled_from(history).events
    )
    assert not find_broadcast_joins(claimed_df)
    assert claimed_df.agg(F.count("*"), F.sum(F.col("event_id") % 2)).first() == (
        EVENT_COUNT // 2,
        EVENT_COUNT // 2,
    )


def test_small_claim_is_broadcast_to_avoid_shuffling_history(
    session, warehouse, history
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    claimed_df = (
        warehouse.ledger.claim_events(
            history.filter("event_id < 3"), Batch("backfill", 0)
        )
        .filled_from(history)
        .events
    )
    assert find_broadcast_joins(claimed_df)
    assert claimed_df.count() == 3


def test_large_batch_deduplicates_against_earlier_batches_without_broadcast(
    warehouse, history, broadcast_keys
):
    warehouse.stored_ids.claim_copies(
        history.filter("event_id % 2 = 0"), Batch("stream", 0)
    )
    claimed_df = warehouse.stored_ids.claim_copies(history, Batch("stream", 1)).events
    assert not broadcast_keys
    assert claimed_df.agg(F.count("*"), F.sum(F.col("event_id") % 2)).first() == (
        EVENT_COUNT // 2,
        EVENT_COUNT // 2,
    )


@pytest.mark.parametrize(("asked", "is_broadcast"), [(9, True), (EVENT_COUNT, False)])
def test_semi_join_broadcasts_only_small_key_sets_and_ignores_duplicates_and_nulls(
    session, history, asked, is_broadcast
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1MB")
    keys = materialize(
        session.range(asked).selectExpr("nullif(id DIV 3, 0) AS event_id")
    )
    matched_df = semi_join_on_keys(history.select("event_id"), keys)
    assert bool(find_broadcast_joins(matched_df)) == is_broadcast
    assert sorted(matched_df.collect()) == list(zip(range(1, (asked - 1) // 3 + 1)))


def test_catalog_with_many_rows_is_shuffled_despite_small_file_size(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    catalog_df = session.range(1_000_000).selectExpr(
        "id AS content_id", "'clip' AS content_type", "9 AS length_seconds"
    )
    enriched_df = with_content(
        session.range(1_500_000).toDF("content_id"), materialize(catalog_df)
    )
    assert not find_broadcast_joins(enriched_df)
    assert enriched_df.agg(F.count("*"), F.sum("length_seconds")).first() == (
        1_500_000,
        9_000_000,
    )


def test_backfilling_stream_gaps_broadcasts_only_catalog(
    session, warehouse, history, broadcast_keys
):
    warehouse.stored_ids.claim_copies(
        history.filter("event_id % 2 = 0"), Batch("stream", 0)
    )
    backfill = Backfill(warehouse.stored_ids, Destinations(warehouse.analytics))
    assert backfill.run_all(history, make_catalog_df(session), at()) == EVENT_COUNT // 2
    assert broadcast_keys == {"content_id"}


def test_backfilling_views_with_many_seen_markers_broadcasts_only_catalog(
    session, warehouse, history, broadcast_keys
):
    warehouse.ledger.adopt(
        history.filter("event_id % 2 = 0").withColumnRenamed("arrived_at", "claimed_at")
    )
    Backfill(warehouse.ledger, Destinations(views=warehouse.views)).run_all(
        history, make_catalog_df(session), at(hours=1)
    )
    assert warehouse.views.contents.read().select(
        "counter", "latest.event_id"
    ).collect() == [(EVENT_COUNT // 2, EVENT_COUNT - 1)]
    assert broadcast_keys == {"content_id"}


def test_large_bucket_table_is_read_without_broadcast(session, warehouse, history):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1MB")
    event_ts = F.timestamp_seconds(F.col("event_id") % 2000 * 60)
    content_id = F.expr("event_id DIV 2000")
    warehouse.views.buckets.merge(
        bucket_writes(
            history.withColumns({"event_ts": event_ts, "content_id": content_id})
        )
    )
    assert not find_broadcast_joins(buckets := warehouse.views.buckets.read())
    assert buckets.count() == EVENT_COUNT


def test_large_purge_does_not_broadcast_deleted_ids(
    session, warehouse, history, broadcast_keys
):
    backfill = Backfill(
        warehouse.ledger, Destinations(warehouse.analytics, warehouse.views)
    )
    backfill.run_all(
        history.withColumn("user_id", F.least("event_id", F.lit(1))),
        make_catalog_df(session),
        at(),
    )
    assert (
        purge_users(warehouse, session.range(1, 2).toDF("user_id")) == EVENT_COUNT - 1
    )
    assert warehouse.views.contents.read().select(
        "counter", "latest.event_id"
    ).collect() == [(1, 0)]
    assert not broadcast_keys & {"event_id", "latest_id"}
