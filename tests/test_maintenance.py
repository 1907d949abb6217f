import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtide import schemas
from playtide.jobs.catalog_load import create_catalog, load_titles
from playtide.jobs.export import export_in_order
from playtide.jobs.maintenance import (
    compact_analytics,
    rebuild_analytics,
    recover_wrapped_inserts,
    repair_unmatched,
)
from playtide.plans import load_reference_sql
from playtide.plans.analytics import event_json_payloads, replay_wrapped_messages
from playtide.plans.ingestion import capture_table_as_changes
from playtide.sources.dataset import Dataset
from playtide.storage.table import Batch
from playtide.storage.warehouse import Warehouse
from playtide.streaming.ingest import Ingest
from tests.support import (
    TITLES,
    assert_same_rows,
    at,
    make_catalog_df,
    envelope,
    event,
    make_events_df,
    make_df,
    message,
    make_messages_df,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def warehouse(folder):
    return Warehouse(folder)


def ingest(spark, warehouse, *batches):
    job = Ingest(
        lambda: make_catalog_df(spark), warehouse.analytics, warehouse.quarantine
    )
    for batch_id, rows in enumerate(batches):
        job.process(job.prepare(make_messages_df(spark, rows)), Batch("test", batch_id))


def wrap_payload(value):
    return {"schema": {"type": "struct"}, "payload": value}


def test_rebuild_overwrites_table_and_range_query_prunes_partitions(spark, warehouse):
    events_df = make_events_df(
        spark, [event(1), event(2, 99), event(3, event_ts=at(days=5))]
    )
    assert [
        rebuild_analytics(warehouse.analytics, events_df, make_catalog_df(spark), at())
        for _ in range(2)
    ] == [3, 3]
    assert warehouse.analytics.events().count() == 3
    in_range_df = warehouse.analytics.events_between(at(), at(hours=1))
    assert_same_rows(in_range_df.select("event_id"), [(1,), (2,)])
    assert not any("2026-01-13" in file for file in in_range_df.inputFiles())


def test_compaction_keeps_first_arrivals_reduces_file_count_and_is_idempotent(
    spark, warehouse
):
    ingest(
        spark,
        warehouse,
        [message(0, event(1))],
        [message(1, event(2)), message(2, event(1, 2, event_ts=at(days=-1)))],
        [message(3, event(2, 2), at(seconds=-1), partition=1)],
    )
    files_before = len(warehouse.analytics.read().inputFiles())
    report = compact_analytics(warehouse.analytics)
    assert_same_rows(
        report, [(at().date(), 3, 2, 14.0), (at(days=-1).date(), 1, 0, None)]
    )
    compacted_rows = collect_tuples(warehouse.analytics.events())
    assert sorted(row[:2] for row in compacted_rows) == [(1, 1), (2, 2)]
    assert len(warehouse.analytics.read().inputFiles()) < files_before
    compact_analytics(warehouse.analytics)
    assert_same_rows(warehouse.analytics.events(), compacted_rows)


def test_repair_rewrites_only_unmatched_rows_and_is_idempotent(spark, warehouse):
    analytics = warehouse.analytics
    rebuild_analytics(
        analytics,
        make_events_df(spark, [event(1), event(2, 98), event(3, 99)]),
        make_catalog_df(spark),
        at(),
    )
    matched_parts = analytics.parts(["2026-01-08"])
    catalog_df = make_catalog_df(spark, [(1, "changed", 1), (98, "clip", 14)])
    assert repair_unmatched(analytics, catalog_df) == 1
    version = analytics.snapshot().version
    assert repair_unmatched(analytics, catalog_df) == 0
    assert analytics.snapshot().version == version and set(matched_parts) < set(
        analytics.parts()
    )
    stored_df = analytics.events().select("event_id", "content_type", "engagement_pct")
    assert_same_rows(stored_df, [(1, "video", 0.02), (2, "clip", 0.5), (3, None, None)])


def test_recovers_only_new_singly_wrapped_inserts(spark, warehouse):
    # These test messages are intentionally wrapped or malformed.
    values = [
        wrap_payload(envelope(event(1, 1))),
        wrap_payload(envelope(event(1, 2))),
        wrap_payload(envelope(event(2))),
        event(2),
        wrap_payload(envelope(event(3), "u")),
        wrap_payload(wrap_payload(envelope(event(4)))),
        wrap_payload(json.dumps(envelope(event(5)))),
        wrap_payload(envelope(event(6), user_id="7")),
        envelope(event(7), "u") | wrap_payload(envelope(event(8))),
        "junk",
    ]
    ingest(
        spark,
        warehouse,
        [message(offset, value) for offset, value in enumerate(values)],
    )
    recovered_df = recover_wrapped_inserts(
        warehouse.quarantine, warehouse.analytics, make_catalog_df(spark)
    )
    assert collect_tuples(
        recovered_df, "event_id", "content_id", "engagement_pct", "topic_offset"
    ) == [(1, 1, 0.02, 0)]
    assert recover_wrapped_inserts(
        warehouse.quarantine, warehouse.analytics, make_catalog_df(spark)
    ).isEmpty()
    assert_same_rows(warehouse.analytics.events().select("event_id"), [(1,), (2,)])
    assert_same_rows(
        warehouse.quarantine.read().select("topic_offset"),
        [(1,), (2,), (4,), (5,), (6,), (7,), (9,)],
    )


def test_replay_wrapped_messages_matches_python_reference(spark, awkward_dir):
    seen_ids = {
        event_id
        for (event_id,) in collect_tuples(
            run_sql(awkward_dir, load_reference_sql("dedup_first_arrival")), "event_id"
        )
    }
    messages_df = Dataset(spark, awkward_dir).messages()
    expected = []
    for _, partition, offset, value in sorted(
        collect_tuples(messages_df, *schemas.ARRIVAL_ORDER, "msg_value")
    ):
        payload = (
            json.loads(value)["payload"]
            if value and value.startswith(b'{"schema"')
            else None
        )
        if payload and payload["op"] == "c" and payload["after"]["id"] not in seen_ids:
            seen_ids.add(payload["after"]["id"])
            expected.append(
                (
                    payload["after"]["id"],
                    payload["after"]["content_id"],
                    partition,
                    offset,
                )
            )
    recovered_df = replay_wrapped_messages(spark, awkward_dir)
    assert_same_rows(
        recovered_df.select(
            "event_id", "content_id", "topic_partition", "topic_offset"
        ),
        expected,
    )


def test_catalog_load_is_idempotent(spark, warehouse):
    rows = [
        (1, 1, "rival", 1, at()),
        (2, 5, None, 1, at()),
        (3, 5, "", -1, at(hours=1)),
        (4, None, "video", 1, at()),
    ]
    loads_df = make_df(spark, rows * 2, schemas.CONTENT_LOADS_SCHEMA)
    for expected_inserts in (1, 0):
        create_catalog(warehouse.catalog, make_catalog_df(spark))
        assert (
            load_titles(warehouse.catalog, warehouse.rejected_lines, loads_df)
            == expected_inserts
        )
    assert_same_rows(warehouse.catalog.read().drop("origin"), [*TITLES, (5, "", -1)])
    rejected_df = warehouse.rejected_lines.read().select("line_id", "reason")
    assert_same_rows(rejected_df, [(2, "no_content_type"), (4, "no_content_id")])


def test_export_sequence_numbers_ascend_in_filename_order(spark, awkward_dir, tmp_path):
    events_df = Dataset(spark, awkward_dir).events()
    export_in_order(events_df, str(tmp_path / "export"))
    files = sorted(Path(tmp_path / "export").glob("part-*"))
    rows = [
        row
        for file in files
        for row in collect_tuples(pq.read_table(file, columns=["seq", "event_id"]))
    ]
    assert len(files) > 1
    assert rows == list(
        enumerate(
            sorted(event_id for (event_id,) in collect_tuples(events_df, "event_id")), 1
        )
    )


def test_cdc_messages_match_source_rows(spark, awkward_dir):
    columns = schemas.column_names(schemas.SOURCE_EVENTS_SCHEMA)
    source_by_id = {
        row[0]: dict(zip(columns, row))
        for row in collect_tuples(Dataset(spark, awkward_dir).source_rows())
    }
    for event_id, key, value, timestamp_str in collect_tuples(
        capture_table_as_changes(spark, awkward_dir)
    ):
        row = source_by_id.pop(event_id)
        assert key == f'{{"id":{event_id}}}'
        assert timestamp_str == f"{row['event_ts']:%Y-%m-%dT%H:%M:%S.%fZ}"
        assert json.loads(value) == {
            "before": None,
            "after": row | {"event_ts": timestamp_str},
            "op": "c",
        }
    assert not source_by_id


def test_json_payloads_round_trip_to_enriched_events(spark, awkward_dir):
    enriched_rows = collect_tuples(
        run_sql(awkward_dir, load_reference_sql("enrich_full_history"))
    )
    events_by_id = {
        row[0]: dict(zip(schemas.ENRICHED_COLUMNS, row)) for row in enriched_rows
    }
    for (
        event_id,
        payload,
        timestamp_str,
        null_count,
        latest_key,
        bucket_key,
    ) in collect_tuples(event_json_payloads(spark, awkward_dir)):
        row = events_by_id.pop(event_id)
        assert timestamp_str == f"{row['event_ts']:%Y-%m-%d %H:%M:%S.%f}"
        assert list(json.loads(payload).items()) == list(
            (row | {"event_ts": timestamp_str}).items()
        )
        assert null_count == list(row.values()).count(None)
        assert latest_key == f"content:last:{row['content_id']}"
        assert bucket_key == f"top:content:bucket:{row['event_ts']:%Y%m%d%H%M}"
    assert not events_by_id
