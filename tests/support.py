"""Helpers for building small test inputs and comparing results. All rows are synthetic."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from playtide import schemas

SCHEMAS = {
    "engagement_events": schemas.SOURCE_EVENTS_SCHEMA,
    "change_messages": schemas.MESSAGES_SCHEMA,
    "content_catalog": schemas.CATALOG_SCHEMA,
    "content_loads": schemas.CONTENT_LOADS_SCHEMA,
    "seen_markers": schemas.SEEN_MARKERS_SCHEMA,
    "delivery_attempts": schemas.DELIVERY_ATTEMPTS_SCHEMA,
    "content_counters": schemas.CARRIED_COUNTERS_SCHEMA,
    "board_scores": schemas.LEADERBOARD_SCORES_SCHEMA,
    "latest_lookups": schemas.LATEST_LOOKUPS_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

START = datetime(2026, 1, 8, 9, tzinfo=UTC)
TITLES = [(1, "video", 300), (2, "clip", 120), (3, "article", None), (4, "podcast", 0)]


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def event(
    event_id,
    content_id=1,
    user_id=7,
    event_type="play",
    event_ts=START,
    duration_ms=7000,
    device="web",
):
    return event_id, content_id, user_id, event_type, event_ts, duration_ms, device


def envelope(row, op="c", lsn=1, **overrides) -> dict:
    after = (
        dict(zip(schemas.column_names(schemas.SOURCE_EVENTS_SCHEMA), row))
        | {"event_ts": row[4].isoformat()}
        | overrides
    )
    images = (
        {"before": {"id": row[0]}, "after": None}
        if op == "d"
        else {"before": None, "after": after}
    )
    return images | {"source": {"lsn": lsn}, "op": op}


def message(offset, value, arrived_at=START, partition=0):
    """Build a topic row from an event tuple, a CDC envelope, a string or bytes."""
    if isinstance(value, tuple):
        value = envelope(value)
    if isinstance(value, dict):
        value = json.dumps(value)
    return (
        offset,
        partition,
        arrived_at,
        None,
        value.encode() if isinstance(value, str) else value,
    )


def arrow_table(rows, schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    rows = list(rows)
    return pa.table(
        [
            pa.array([row[n] for row in rows], dtype)
            for n, (_, dtype) in enumerate(fields)
        ],
        pa.schema(fields),
    )


def make_df(spark, rows, schema: str):
    return spark.createDataFrame(arrow_table(rows, schema))


def make_events_df(spark, rows):
    return make_df(spark, rows, schemas.EVENT_SCHEMA)


def make_messages_df(spark, rows):
    return make_df(spark, rows, schemas.MESSAGES_SCHEMA)


def make_catalog_df(spark, rows=TITLES):
    return make_df(spark, rows, schemas.CATALOG_SCHEMA)


def write_tables(
    folder: Path, tables: dict[str, list[tuple]], base: Path | None = None
) -> str:
    """Write the rows as a Parquet export, preceded by the rows of the `base` export if given."""
    for name, schema in SCHEMAS.items():
        table = arrow_table(tables.get(name, []), schema)
        if base:
            table = pa.concat_tables(
                [pq.read_table(base / f"{name}.parquet").cast(table.schema), table]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result, *columns: str) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return [tuple(map(_to_utc, row)) for row in zip(*values)]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats to 11 significant digits."""
    actual_counts, expected_counts = (
        Counter(map(_round_floats, r if isinstance(r, list) else collect_tuples(r)))
        for r in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def _round_floats(row) -> tuple:
    return tuple(
        float(f"{value:.11g}") if isinstance(value, float) else value for value in row
    )
