"""Decoding and encoding of JSON change data capture (CDC) messages for the events table."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions.clock import timestamp_literal, parse_event_time, utc_text
from playtide.functions.json_values import to_json_with_nulls, with_parsed_json
from playtide.functions.reuse import built_once
from playtide.schemas import (
    ARRIVAL_ORDER,
    EVENT_COLUMNS,
    EVENT_VALUE_COLUMNS,
    SOURCE_EVENTS_SCHEMA,
    column_names,
)

# CDC operation codes used in a message's `op` field.
INSERT = "c"
SNAPSHOT_READ = "r"
UPDATE = "u"
DELETE = "d"
ALL_OPS = (INSERT, SNAPSHOT_READ, UPDATE, DELETE)

# Schemas of a row and its CDC envelope. Undeclared fields are ignored.
ROW_SCHEMA = "id bigint, content_id bigint, user_id bigint, event_type string, event_ts string, duration_ms int, device string"
ENVELOPE_SCHEMA = f"struct<op string, before struct<id bigint>, after struct<{ROW_SCHEMA}>, source struct<lsn bigint>>"


def decode_messages(messages: DataFrame, wrapped: bool = False) -> DataFrame:
    """Decode each message into one typed row, without failing on malformed input.

    `reason` is null for a valid change. Otherwise it holds the rejection reason, `field_name` identifies
    the invalid field, if any, and `msg_key` and `msg_value` keep the original bytes. If `wrapped` is set,
    the envelope is read from the `payload` field, as emitted by connectors with schemas enabled.
    """
    parsed = with_parsed_json(
        messages,
        "_message",
        "msg_value",
        f"struct<payload {ENVELOPE_SCHEMA}>" if wrapped else ENVELOPE_SCHEMA,
    )
    typed = parsed.select(
        *messages.columns,
        _change_columns("_message.payload" if wrapped else "_message"),
    )
    is_invalid = F.col("reason").isNotNull()
    return (
        typed.withColumn("reason", _rejection_reason())
        .withColumns(
            {
                "field_name": F.when(
                    F.col("reason") == "bad_field", _first_bad_field()
                ),
                "value_bytes": F.length("msg_value").cast("bigint"),
                "msg_key": F.when(is_invalid, F.col("msg_key")),
                "msg_value": F.when(is_invalid, F.col("msg_value")),
            }
        )
        .drop("_is_object", "_has_row")
    )


@built_once
def _change_columns(column: str) -> Column:
    envelope = F.col(column)
    is_delete = envelope["op"] == DELETE
    before = envelope["before"]
    after = envelope["after"]
    values = {name: after[name] for name in EVENT_VALUE_COLUMNS} | {
        "event_ts": parse_event_time(after["event_ts"])
    }
    change = F.struct(
        envelope.isNotNull().alias("_is_object"),
        F.when(is_delete, before.isNotNull())
        .otherwise(after.isNotNull())
        .alias("_has_row"),
        envelope["op"].alias("op"),
        envelope["source"]["lsn"].alias("lsn"),
        F.when(is_delete, before["id"]).otherwise(after["id"]).alias("event_id"),
        *(F.when(~is_delete, value).alias(name) for name, value in values.items()),
    )
    return F.inline(F.array(change))


@built_once
def _first_bad_field() -> Column:
    invalid_field = F.when(F.col("event_id").isNull(), "id").when(
        F.col("op") == DELETE, None
    )
    for name in ("content_id", "user_id", "event_type"):
        invalid_field = invalid_field.when(F.col(name).isNull(), name)
    return invalid_field


@built_once
def _rejection_reason() -> Column:
    op = F.col("op")
    return (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "no_value")
        .when(~F.col("_is_object"), "not_object")
        .when(op.isNull() | ~op.isin(*ALL_OPS), "bad_op")
        .when(~F.col("_has_row"), "no_row")
        .when(_first_bad_field().isNotNull(), "bad_field")
        .when((op != DELETE) & F.col("event_ts").isNull(), "bad_time")
    )


def valid_changes(decoded: DataFrame, ops: Collection[str] = ALL_OPS) -> DataFrame:
    """Return valid changes for the given operations, including duplicates."""
    if unknown_ops := set(ops) - set(ALL_OPS):
        raise ValueError(f"Unknown ops {sorted(unknown_ops)}; choose from {ALL_OPS}.")
    predicate = F.col("reason").isNull() & F.col("op").isin(*ops)
    return decoded.filter(predicate).select(
        "topic_partition", "topic_offset", "arrived_at", "op", "lsn", *EVENT_COLUMNS
    )


def valid_inserts(
    decoded: DataFrame, values: tuple[str, ...] = EVENT_VALUE_COLUMNS
) -> DataFrame:
    """Return the event ID, `values` columns and arrival columns of valid inserts, including duplicates."""
    return valid_changes(decoded, [INSERT]).select("event_id", *values, *ARRIVAL_ORDER)


def sequenced_changes(decoded: DataFrame) -> DataFrame:
    """Return all valid changes, defaulting a null log sequence number (`lsn`) to 0 for ordering."""
    return valid_changes(decoded).withColumn("lsn", F.coalesce("lsn", F.lit(0)))


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their rejection reason and original bytes."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        *ARRIVAL_ORDER, "msg_key", "msg_value", "reason", "field_name"
    )


def encode_inserts(
    source_rows: DataFrame, captured_at: datetime, num_partitions: int = 16
) -> DataFrame:
    """Encode each source row as an insert message that decodes back to exactly that row.

    IDs are used as offsets, so each partition replays in ID order and no sort is needed to assign offsets.
    """
    fields = {name: F.col(name) for name in column_names(SOURCE_EVENTS_SCHEMA)}
    fields["event_ts"] = utc_text("event_ts", separator="T", suffix="Z")
    envelope = F.struct(
        F.lit(None).cast("string").alias("before"),
        F.struct(*(value.alias(name) for name, value in fields.items())).alias("after"),
        F.lit(INSERT).alias("op"),
    )
    return source_rows.select(
        F.col("id").alias("topic_offset"),
        F.pmod(F.hash("id"), F.lit(num_partitions)).alias("topic_partition"),
        timestamp_literal(captured_at).alias("arrived_at"),
        to_json_with_nulls(F.struct("id")).cast("binary").alias("msg_key"),
        to_json_with_nulls(envelope).cast("binary").alias("msg_value"),
    )
