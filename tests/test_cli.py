"""End-to-end tests that run CLI workflows against a warehouse."""

import pytest

from playtide.cli import main
from playtide.folders import Folder
from playtide.sinks.stand_ins import received_events, stored_entries
from playtide.storage.warehouse import Warehouse
from playtide.streaming.buckets import MinuteCounts
from tests.support import (
    TITLES,
    assert_same_rows,
    at,
    event,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    for name, events in (
        ("early", [event(1), event(2, 5)]),
        ("all", [event(1), event(2, 5), event(3, 5)]),
    ):
        (tmp_path / name).mkdir()
        tables = {
            "engagement_events": [(*row, None) for row in events],
            "content_catalog": TITLES,
            "content_loads": [(1, 5, "lesson", 70, at())],
        }
        write_tables(tmp_path / name, tables)

    def run_cli(command: str) -> str:
        main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    return run_cli


def test_capture_fanout_backfill_leaderboard_and_repair(spark, tmp_path, run):
    warehouse = Warehouse(Folder(spark, tmp_path / "warehouse"))
    warehouse_arg = "--warehouse @warehouse"
    catalog_arg = "--catalog @all/content_catalog.parquet"
    as_of_arg = "--as-of 2026-01-08T09:05:00"

    run(
        "capture @topic --events @early/engagement_events.parquet --as-of 2026-01-08T09:00:01"
    )
    run(
        f"fanout {warehouse_arg} {catalog_arg} --topic @topic --progress @progress --starting earliest --once"
    )
    backfill_cmd = f"backfill {warehouse_arg} {catalog_arg} {as_of_arg} --events @all/engagement_events.parquet"
    assert (
        run(f"{backfill_cmd} --start 2026-01-08T09:00:00 --end 2026-01-08T10:00:00")
        == "1 rows inserted\n"
    )
    assert_same_rows(
        received_events(spark, warehouse.stand_in_receiver).select("event_id"),
        [(1,), (2,)],
    )
    assert run(f"resend {warehouse_arg} {as_of_arg}") == "0 events sent\n"

    assert "|    1|         5|    2|" in run(f"leaderboard {warehouse_arg} {as_of_arg}")
    assert "|3       |5 " in run(f"latest 5 {warehouse_arg} {as_of_arg}")
    assert (
        run(
            f"load-content {warehouse_arg} {catalog_arg} --lines @all/content_loads.parquet"
        )
        == "1 titles added\n"
    )
    assert run(f"repair {warehouse_arg}") == "2 rows repaired\n"
    assert run(f"recover {warehouse_arg}") == "0 events recovered\n"

    entries = collect_tuples(
        stored_entries(spark, warehouse.stand_in_store, at(minutes=6))
    )
    run(f"compact {warehouse_arg} {as_of_arg}")
    run(f"republish {warehouse_arg}")
    assert_same_rows(
        stored_entries(spark, warehouse.stand_in_store, at(minutes=6)), entries
    )
    assert_same_rows(
        warehouse.analytics.events().select("event_id", "engagement_pct"),
        [(1, 0.02), (2, 0.1), (3, 0.1)],
    )
    assert "lesson" in run(f"recent {warehouse_arg}")


def test_ingest_maintain_export_and_plan(spark, tmp_path, run):
    run("capture @topic --events @all/engagement_events.parquet")
    run("ingest --warehouse @warehouse --topic @topic --progress @ingested --once")
    assert (
        Warehouse(Folder(spark, tmp_path / "warehouse")).analytics.events().count() == 3
    )

    run(
        "maintain minute-counts --warehouse @warehouse --topic @topic --progress @counted --once"
    )
    run("compact --warehouse @warehouse")
    counts = MinuteCounts(
        Folder(spark, tmp_path / "warehouse" / "minute-counts")
    ).result()
    assert_same_rows(counts.select("content_id", "event_count"), [(1, 1), (5, 2)])

    run("export @exported --events @all/engagement_events.parquet")
    run("plan user_engagement_profile --data @all --output @profiles")
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("exported", "profiles")
    ] == [3, 1]


def test_exactly_once_deduplication_state_never_expires(run):
    for _ in range(2):
        run(
            "capture @topic --events @early/engagement_events.parquet --as-of 2026-01-08"
        )
    run(
        "ingest --exactly-once --warehouse @warehouse --topic @topic --progress @progress --once"
    )
    backfill_cmd = "backfill --exactly-once --warehouse @warehouse --events @all/engagement_events.parquet"
    assert (
        run(f"{backfill_cmd} --start 2026-01-01 --end 2026-02-01 --as-of 2026-06-01")
        == "1 rows inserted\n"
    )


def test_exactly_once_backfill_and_fanout_deduplicate_across_jobs(spark, tmp_path, run):
    fanout_cmd = "fanout --warehouse @warehouse --topic @topic --progress @progress --starting earliest --once"
    backfill_cmd = "backfill --exactly-once --warehouse @warehouse --start 2026-01-01 --end 2026-02-01 --as-of 2026-06-01"
    run("capture @topic --events @early/engagement_events.parquet --as-of 2026-01-08")
    run(fanout_cmd)
    assert (
        run(f"{backfill_cmd} --events @early/engagement_events.parquet")
        == "0 rows inserted\n"
    )
    assert (
        run(f"{backfill_cmd} --events @all/engagement_events.parquet")
        == "1 rows inserted\n"
    )
    run(
        "capture @topic --events @all/engagement_events.parquet --as-of 2026-06-01T01:00:00"
    )
    run(fanout_cmd)
    receiver = Warehouse(Folder(spark, tmp_path / "warehouse")).stand_in_receiver
    assert (3,) not in collect_tuples(received_events(spark, receiver), "event_id")


@pytest.mark.parametrize(
    "line",
    [
        "backfill --warehouse @w --events @e --start 2026-01-08",
        "plan nothing --data @all",
    ],
)
def test_rejects_missing_or_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)
