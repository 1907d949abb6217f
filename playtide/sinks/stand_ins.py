"""A fake store and receiver backed by a shared folder (a `Folder.uri`), for dry runs and tests without a server."""

import time
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtide.folders import Folder
from playtide.functions.clock import timestamp_literal
from playtide.operators.joins import lookup_join
from playtide.runtime import empty_dataframe
from playtide.schemas import ENRICHED_SCHEMA
from playtide.sinks.key_value import ENTRY_SCHEMA, Put
from playtide.sinks.receivers import Post, Reply, Request
from playtide.sinks.task_files import recording

# Schema of the JSON payload, where the event timestamp is serialized as a string.
PAYLOAD_SCHEMA = ENRICHED_SCHEMA.replace("event_ts timestamp", "event_ts string")


@dataclass(frozen=True)
class FolderStore:
    """A fake key-value store that records every entry. Use `stored_entries` to read it like a real store."""

    path: str

    def connect(self) -> AbstractContextManager[Put]:
        return recording(self.path)


@dataclass(frozen=True)
class FolderReceiver:
    """A fake receiver that acknowledges requests and records them for `received_calls`.

    To simulate failures, set `refuse_every`: a request whose smallest event id is a multiple of it
    gets a 200 response with an error body on its first attempt. Set `hangs` to time out every request.
    """

    path: str
    refuse_every: int | None = None
    hangs: bool = False

    @contextmanager
    def connect(self) -> Iterator[Post]:
        schema = pa.schema(
            zip(Request._fields, (pa.string(), pa.int64(), pa.int32(), pa.string()))
        )
        requests: list[Request] = []

        def post(request: Request, timeout: float) -> Reply:
            requests.append(request)
            if self.hangs:
                time.sleep(2 * timeout)
                raise TimeoutError
            return Reply(
                200,
                '{"status":"error"}' if self._refuses(request) else '{"status":"ok"}',
            )

        try:
            yield post
        finally:
            if requests:
                with recording(self.path) as write_batch:
                    write_batch(pa.record_batch(list(zip(*requests)), schema=schema))

    def _refuses(self, request: Request) -> bool:
        return (
            bool(self.refuse_every)
            and request.attempt == 1
            and request.request_key % self.refuse_every == 0
        )


def stored_entries(
    spark: SparkSession, store: FolderStore, as_of: datetime
) -> DataFrame:
    """Return the store's contents after all writes, excluding keys that expired by `as_of`."""
    entries = _read_recorded(spark, store.path, ENTRY_SCHEMA)
    has_value = F.col("entry_value") != ""
    keys = entries.groupBy("entry_key").agg(
        F.max("oldest_revision").alias("oldest_revision"),
        F.max_by("expires_at", F.when(has_value, F.col("revision"))).alias(
            "expires_at"
        ),
    )
    unexpired_keys = keys.filter(
        F.col("expires_at").isNull() | (F.col("expires_at") > timestamp_literal(as_of))
    )
    precedence = F.struct(F.col("entry_value").try_cast("bigint"), "revision")
    return (
        lookup_join(
            entries.drop("oldest_revision", "expires_at"), unexpired_keys, "entry_key"
        )
        .filter(has_value & (F.col("revision") >= F.col("oldest_revision")))
        .groupBy("entry_key", "member", "expires_at")
        .agg(F.max_by("entry_value", precedence).alias("entry_value"))
        .select("entry_key", "member", "entry_value", "expires_at")
    )


def received_calls(spark: SparkSession, receiver: FolderReceiver) -> DataFrame:
    """Return every request the receiver recorded, including duplicates."""
    return _read_recorded(
        spark,
        receiver.path,
        "request_id string, request_key bigint, attempt int, body string",
    )


def received_events(spark: SparkSession, receiver: FolderReceiver) -> DataFrame:
    """Parse the recorded request bodies into one row per event."""
    parsed = received_calls(spark, receiver).withColumn(
        "events", F.from_json("body", f"array<struct<{PAYLOAD_SCHEMA}>>")
    )
    with_size = parsed.withColumn("request_size", F.size("events"))
    return with_size.select(
        "request_id", "request_key", "request_size", F.inline_outer("events")
    )


def _read_recorded(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not Folder(spark, path).exists():
        return empty_dataframe(spark, StructType.fromDDL(schema))
    return spark.read.schema(schema).parquet(path)
