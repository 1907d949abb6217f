import sys
from itertools import permutations
from unittest.mock import MagicMock, call

import pytest

from playtide.jobs.leaderboard import rebuild_leaderboard
from playtide.operators.buckets import minute_buckets
from playtide.operators.enrich import enrich
from playtide.schemas import LEADERBOARD_SCORES_SCHEMA
from playtide.sinks.key_value import ENTRY_SCHEMA, RedisStore
from playtide.sinks.stand_ins import FolderStore, stored_entries
from playtide.storage.analytics import as_backfilled
from playtide.storage.table import Batch
from playtide.storage.warehouse import Warehouse
from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    make_catalog_df,
    event,
    make_events_df,
    make_df,
    collect_tuples,
)

SCORES_SCHEMA = "content_id bigint, score bigint"
AS_OF = at(minutes=30, seconds=20)


@pytest.fixture
def warehouse(folder):
    return Warehouse(folder)


def write(warehouse, row, written_at):
    spark = warehouse.folder.spark
    events_df = as_backfilled(
        enrich(make_events_df(spark, [row]), make_catalog_df(spark)), written_at
    )
    warehouse.views.apply(events_df, Batch("test", row[0]), warehouse.stand_in_store)


def members(warehouse, key, as_of):
    entries = collect_tuples(
        stored_entries(warehouse.folder.spark, warehouse.stand_in_store, as_of)
    )
    return {
        member: value for entry_key, member, value, _ in entries if entry_key == key
    }


def test_bucket_members_expire_together_and_next_write_starts_new_bucket(warehouse):
    key = "top:content:bucket:202601080900"
    write(warehouse, event(1, 1), at())
    write(warehouse, event(2, 2), at(minutes=10))
    warehouse.views.release_expired(at(minutes=20))
    assert members(warehouse, key, at(minutes=20)) == {"1": "1", "2": "1"}
    assert warehouse.views.live_buckets(at(minutes=20)).count() == 2
    assert members(warehouse, key, at(minutes=25)) == {}

    write(warehouse, event(3, 2), at(minutes=25))
    assert members(warehouse, key, at(minutes=26)) == {"2": "1"}
    warehouse.views.release_expired(at(minutes=40))
    assert warehouse.views.buckets.parts() == []


def test_only_changed_members_are_published_unless_late_write_merges_bucket_lifetimes(
    spark, warehouse
):
    key = "top:content:bucket:202601080900"
    write(warehouse, event(1, 1), at())
    write(warehouse, event(2, 2), at(minutes=1))
    assert (
        spark.read.parquet(warehouse.stand_in_store.path)
        .filter(f"entry_key = '{key}'")
        .count()
        == 2
    )
    write(warehouse, event(3, 3), at(minutes=20))
    assert members(warehouse, key, at(minutes=21)) == {"3": "1"}
    write(warehouse, event(4, 4), at(minutes=10))
    assert members(warehouse, key, at(minutes=21)) == dict.fromkeys("1234", "1")


def test_folder_store_requires_uri_scheme_to_avoid_executor_local_writes(
    warehouse, tmp_path
):
    assert warehouse.stand_in_store.path.startswith("file:/")
    with pytest.raises(ValueError, match="names no file system"), FolderStore(
        str(tmp_path)
    ).connect():
        pass


def test_latest_event_is_last_write_wins_with_one_hour_ttl(spark, warehouse):
    write(warehouse, event(1, event_ts=at(minutes=5)), at(minutes=5))
    write(warehouse, event(2, event_ts=at(minutes=1)), at(minutes=6))
    lookup_keys_df = make_df(spark, [(1,), (2,), (None,)], "content_id bigint")
    assert collect_tuples(
        warehouse.views.latest_events(lookup_keys_df, at(minutes=65)), "event_id"
    ) == [(2,)]
    assert warehouse.views.latest_events(lookup_keys_df, at(minutes=66)).isEmpty()


def test_store_writes_are_idempotent_and_order_independent(spark, folder):
    expires_at = at(hours=1)
    batches = [
        [("text", "", "old", 1, 1, None), ("set", "gone", "9", 1, 1, at(minutes=1))],
        [("text", "", "new", 2, 2, None), ("set", "a", "9", 5, 5, at(minutes=2))],
        [("set", "a", "10", 6, 5, expires_at), ("set", "b", "1", 6, 5, expires_at)],
    ]
    for index, write_order in enumerate(permutations(batches)):
        store = FolderStore((folder / str(index)).uri)
        for rows in (*write_order, write_order[0]):
            with store.connect() as put:
                put(arrow_table(rows, ENTRY_SCHEMA).to_batches()[0])
        expected = [
            ("text", "", "new", None),
            ("set", "a", "10", expires_at),
            ("set", "b", "1", expires_at),
        ]
        assert_same_rows(stored_entries(spark, store, at()), expected)


def test_redis_store_pipelines_one_script_call_per_entry(monkeypatch):
    redis = MagicMock()
    monkeypatch.setitem(sys.modules, "redis", redis)
    client = redis.Redis.from_url.return_value.__enter__.return_value
    with RedisStore("redis://store.invalid").connect() as put:
        put(
            arrow_table(
                [("count", "", "2", 2, 2, None), ("set", "47", "3", 9, 8, at())],
                ENTRY_SCHEMA,
            ).to_batches()[0]
        )
    pipeline = client.pipeline.return_value
    assert client.register_script.return_value.call_args_list == [
        call(
            keys=["count", "revision:{count}"],
            args=["", "2", 2, 2, ""],
            client=pipeline,
        ),
        call(
            keys=["set", "revision:{set}"],
            args=["47", "3", 9, 8, 1_767_862_800_000],
            client=pipeline,
        ),
    ]
    pipeline.execute.assert_called_once()


def test_leaderboard_window_covers_ten_whole_minutes_including_current_minute(
    spark, warehouse
):
    timestamps = [
        at(minutes=20, seconds=59),
        at(minutes=21),
        at(minutes=30, seconds=59),
        at(minutes=31),
    ]
    events_df = make_events_df(
        spark, [event(n, n, event_ts=ts) for n, ts in enumerate(timestamps)]
    )
    assert collect_tuples(
        rebuild_leaderboard(minute_buckets(events_df), warehouse.board, AS_OF)
    ) == [(1, 2, 1), (2, 1, 1)]
    weighted_df = rebuild_leaderboard(
        minute_buckets(events_df, weight=2), warehouse.board, AS_OF, minutes=1
    )
    assert collect_tuples(weighted_df) == [(1, 2, 2)]


def test_leaderboard_breaks_ties_by_id_as_string_and_stores_all_members(
    spark, warehouse
):
    buckets_df = minute_buckets(
        make_events_df(spark, [event(n, n, event_ts=AS_OF) for n in range(1, 13)])
    )
    leaderboard_df = rebuild_leaderboard(buckets_df, warehouse.board, AS_OF)
    assert [
        content_id for _, content_id, _ in sorted(collect_tuples(leaderboard_df))
    ] == [9, 8, 7, 6, 5, 4, 3, 2, 12, 11, 10]
    assert warehouse.board.members(at(minutes=32, seconds=19)).count() == 12
    assert warehouse.board.members(at(minutes=32, seconds=20)).isEmpty()


def test_rebuild_removes_stale_members_from_table_and_store(spark, warehouse):
    for content_ids in ([1, 2], [2], []):
        buckets_df = minute_buckets(
            make_events_df(spark, [event(n, n, event_ts=AS_OF) for n in content_ids])
        )
        leaderboard_df = rebuild_leaderboard(
            buckets_df, warehouse.board, AS_OF, store=warehouse.stand_in_store
        )
        assert leaderboard_df.count() == len(content_ids)
        assert members(warehouse, "top:content:10m", AS_OF) == {
            str(n): "1" for n in content_ids
        }


@pytest.mark.parametrize(
    ("age_seconds", "expected"),
    [
        (119, [(1, 5, "kept"), (2, 4, "overwritten"), (3, 1, "added")]),
        (120, [(2, 4, "added"), (3, 1, "added")]),
    ],
)
def test_upsert_preserves_other_members_unless_leaderboard_has_expired(
    spark, warehouse, age_seconds, expected
):
    leaderboard = warehouse.board
    as_of = at(seconds=age_seconds)
    leaderboard.adopt(
        make_df(spark, [(1, 5, at(days=-9)), (2, 3, at())], LEADERBOARD_SCORES_SCHEMA)
    )
    leaderboard.upsert(make_df(spark, [(2, 4), (3, 1)], SCORES_SCHEMA), as_of)
    assert_same_rows(
        leaderboard.members(as_of),
        [(*row, at(seconds=age_seconds + 120)) for row in expected],
    )


def test_empty_upsert_is_noop(spark, warehouse):
    warehouse.board.adopt(make_df(spark, [(1, 5, at())], LEADERBOARD_SCORES_SCHEMA))
    warehouse.board.upsert(make_df(spark, [], SCORES_SCHEMA), at(seconds=60))
    assert warehouse.board.table.snapshot().version == 1
    assert collect_tuples(warehouse.board.members(at(seconds=60))) == [
        (1, 5, "kept", at(seconds=120))
    ]
