import pytest

from playtide.jobs.backfill import Backfill
from playtide.jobs.purge import purge_users
from playtide.reports.leaderboards import rapid_players
from playtide.schemas import CARRIED_COUNTERS_SCHEMA
from playtide.storage.destinations import Destinations
from playtide.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    make_catalog_df,
    event,
    make_events_df,
    make_df,
    collect_tuples,
)

# Users 8 and 9 will be purged.
HISTORY = [
    event(1, 1, 7),
    event(2, 1, 8),
    event(3, 1, 8, event_ts=at(minutes=5)),
    event(4, 2, 8),
    event(5, 1, 9),
]


def users(spark, *user_ids):
    return make_df(spark, zip(user_ids), "user_id bigint")


@pytest.mark.parametrize(
    "failing_table",
    [lambda w: w.views.buckets, lambda w: w.analytics],
    ids=["views", "table"],
)
def test_interrupted_purge_resumes_on_next_run_and_retracts_each_event_once(
    spark, folder, failing_table
):
    def simulate_crash(*args, **kwargs):
        raise OSError("simulated crash")

    warehouse = Warehouse(folder)
    failing_warehouse = Warehouse(folder)
    warehouse.views.carry_over(make_df(spark, [(2, 100)], CARRIED_COUNTERS_SCHEMA))
    backfill = Backfill(
        warehouse.ledger, Destinations(warehouse.analytics, warehouse.views)
    )
    backfill.run_all(make_events_df(spark, HISTORY), make_catalog_df(spark), at(days=1))
    failing_table(failing_warehouse).write = simulate_crash
    with pytest.raises(OSError, match="simulated crash"):
        purge_users(failing_warehouse, users(spark, 8, 8, None))

    assert [
        purge_users(warehouse, users(spark, *user_ids)) for user_ids in ([9], [8, 9])
    ] == [4, 0]
    assert collect_tuples(warehouse.analytics.events(), "event_id") == [(1,)]
    contents_df = warehouse.views.contents.read().select(
        "content_id", "counter", "latest.event_id"
    )
    assert_same_rows(contents_df, [(1, 1, 1), (2, 100, None)])
    assert collect_tuples(
        warehouse.views.buckets.read(), "bucket_start", "content_id", "event_count"
    ) == [(at(), 1, 1)]


def test_rapid_players_uses_sliding_one_minute_window_with_exclusive_bound(spark):
    play_offsets_by_user = {
        1: [50 + n for n in range(21)],
        2: [3 * n for n in range(21)],
        3: [0] * 20,
        4: [0] * 500,
    }
    rows = [
        event(0, user_id=user, event_ts=at(seconds=n))
        for user, offsets in play_offsets_by_user.items()
        for n in offsets
    ]
    assert_same_rows(
        rapid_players(
            make_events_df(spark, [*rows, event(0, user_id=3, event_type="like")])
        ),
        [(1,), (4,)],
    )
