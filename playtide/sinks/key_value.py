"""Publish entries to a key-value store from the executors.

Each entry holds an absolute value, never an increment, and two revisions. `revision` orders the
writes to its key, and `oldest_revision` invalidates all writes with a lower revision. Among valid writes,
each sorted set member keeps its highest score. Writes are therefore idempotent and order-independent:
the store converges to the same state despite task retries, batch replays or concurrent writers.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.sinks.tasks import map_in_arrow

# `member` is empty for a string key and holds the member name for a sorted set.
ENTRY_SCHEMA = (
    "entry_key string, member string, entry_value string, revision bigint, oldest_revision bigint, "
    "expires_at timestamp"
)

Put = Callable[[pa.RecordBatch], None]


class KeyValueStore(Protocol):
    def connect(self) -> AbstractContextManager[Put]:
        """Open a connection for one task and yield a function that writes a batch of entries."""


def sorted_set_entry(
    key: Column,
    member: Column,
    score: Column,
    revision: Column,
    oldest_revision: Column,
    expires_at: Column,
) -> Column:
    """Build an entry for one sorted set member. The expiry applies to the whole set."""
    return F.struct(
        key.alias("entry_key"),
        member.alias("member"),
        score.cast("string").alias("entry_value"),
        revision.cast("bigint").alias("revision"),
        oldest_revision.cast("bigint").alias("oldest_revision"),
        expires_at.cast("timestamp").alias("expires_at"),
    )


def text_entry(
    key: Column, value: Column, revision: Column, expires_at: Column | None = None
) -> Column:
    """Build a string entry that overwrites all earlier revisions of its key."""
    return sorted_set_entry(
        key, F.lit(""), value, revision, revision, F.lit(expires_at)
    )


def tombstone_entry(key: Column, revision: Column) -> Column:
    """Build a tombstone that invalidates earlier revisions, deleting the key if it has no newer data."""
    return text_entry(key, F.lit(""), revision)


def publish(entries: DataFrame, store: KeyValueStore) -> None:
    """Write entries using one connection per task. Store errors propagate to the caller."""

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with store.connect() as put:
            for batch in batches:
                put(batch)
                yield pa.record_batch({"entries": [batch.num_rows]})

    map_in_arrow(entries, write_partition, "entries bigint").write.format("noop").mode(
        "append"
    ).save()


# Lua script that applies one entry. KEYS: the entry's key, and a metadata key holding its oldest valid revision.
# ARGV: member, value, revision, oldest revision, and the expiry in epoch milliseconds or "".
_APPLY_ENTRY_SCRIPT = """
local oldest = tonumber(redis.call('GET', KEYS[2]) or '-1')
if tonumber(ARGV[3]) < oldest then return 0 end
if tonumber(ARGV[4]) > oldest then
  redis.call('DEL', KEYS[1])
  redis.call('SET', KEYS[2], ARGV[4])
end
if ARGV[2] == '' then return 0 end
if ARGV[1] == '' then
  redis.call('SET', KEYS[1], ARGV[2])
else
  redis.call('ZADD', KEYS[1], 'GT', ARGV[2], ARGV[1])
end
if ARGV[5] ~= '' then
  for _, key in ipairs(KEYS) do
    redis.call('PEXPIREAT', key, ARGV[5], 'NX')
    redis.call('PEXPIREAT', key, ARGV[5], 'GT')
  end
end
return 1
"""


@dataclass(frozen=True)
class RedisStore:
    """A key-value store backed by Redis 7 or later. Requires the `redis` package on the executors."""

    url: str

    @contextmanager
    def connect(self) -> Iterator[Put]:
        try:
            import redis
        except ImportError as exc:
            raise RuntimeError(
                "Publishing to Redis needs the redis package on every executor."
            ) from exc

        with redis.Redis.from_url(self.url) as client:
            apply_entry = client.register_script(_APPLY_ENTRY_SCRIPT)

            def put(entries: pa.RecordBatch) -> None:
                pipeline = client.pipeline(transaction=False)
                for key, *values, expires_at in zip(
                    *(column.to_pylist() for column in entries.columns)
                ):
                    expiry_ms = (
                        ""
                        if expires_at is None
                        else round(expires_at.timestamp() * 1000)
                    )
                    apply_entry(
                        keys=[key, f"revision:{{{key}}}"],
                        args=[*values, expiry_ms],
                        client=pipeline,
                    )
                pipeline.execute()

            yield put
