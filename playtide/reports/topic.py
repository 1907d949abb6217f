"""Reports on the CDC topic: message quality, arrival lag, field profiles and event version history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.arithmetic import sum_columns
from playtide.functions.clock import HOUR, to_micros, period_start
from playtide.functions.json_values import with_parsed_json
from playtide.operators.changes import (
    DELETE,
    INSERT,
    ROW_SCHEMA,
    SNAPSHOT_READ,
    UPDATE,
    sequenced_changes,
)
from playtide.operators.dedup import earliest_copy
from playtide.operators.quantiles import exact_percentiles
from playtide.operators.sequences import Lead, RunningTotal, add_running_aggregates
from playtide.runtime import materialize
from playtide.schemas import column_names
from playtide.settings import FRESHNESS_TARGET


def hourly_message_counts(decoded: DataFrame) -> DataFrame:
    """Count messages per arrival hour, split into first inserts, duplicates, other operations and invalid messages."""
    op = F.when(F.col("reason").isNull(), F.col("op"))
    counts = decoded.groupBy(
        period_start("arrived_at", HOUR).alias("hour_start"),
        op.alias("op"),
        F.when(op == INSERT, F.col("event_id")).alias("inserted_id"),
    ).agg(
        F.count("*").alias("messages"),
        F.sum(F.coalesce("value_bytes", F.lit(0))).alias("value_bytes"),
    )

    # After aggregation, each inserted ID has at most one row per hour, regardless of duplicates.
    is_first_hour = F.col("hour_start") == F.min("hour_start").over(
        Window.partitionBy("inserted_id")
    )
    flagged = counts.withColumn(
        "has_first", F.col("inserted_id").isNotNull() & is_first_hour
    )

    def count_messages(operation: str | None) -> Column:
        return F.sum(
            F.when(F.col("op").eqNullSafe(operation), F.col("messages")).otherwise(0)
        )

    return flagged.groupBy("hour_start").agg(
        *sum_columns("messages"),
        F.count_if("has_first").alias("first_inserts"),
        (count_messages(INSERT) - F.count_if("has_first")).alias("repeat_inserts"),
        count_messages(UPDATE).alias("updates"),
        count_messages(DELETE).alias("deletes"),
        count_messages(SNAPSHOT_READ).alias("snapshot_reads"),
        count_messages(None).alias("invalid_messages"),
        *sum_columns("value_bytes"),
    )


def hourly_arrival_lag(events: DataFrame) -> DataFrame:
    """Summarize the hourly lag from event time to topic arrival and compare it with the freshness target."""
    lags = materialize(
        events.select(
            period_start("arrived_at", HOUR).alias("hour_start"),
            (F.unix_micros("arrived_at") - F.unix_micros("event_ts")).alias("lag_us"),
        )
    )
    lag = F.col("lag_us")
    target = to_micros(FRESHNESS_TARGET)
    counts = lags.groupBy("hour_start").agg(
        F.count("*").alias("event_count"),
        F.count_if(lag < 0).alias("dated_ahead"),
        F.count_if((lag >= 0) & (lag < target)).alias("within_target"),
        F.count_if(lag >= target).alias("over_target"),
        F.max(lag).alias("max_lag_us"),
    )
    percentiles = exact_percentiles(
        lags, "hour_start", "lag_us", {"p50_lag_us": 50, "p99_lag_us": 99}
    )
    return counts.join(percentiles, "hour_start").select(
        *counts.columns[:-1], "p50_lag_us", "p99_lag_us", "max_lag_us"
    )


def profile_row_fields(messages: DataFrame) -> DataFrame:
    """Profile each field in the `after` payloads, including whether `ROW_SCHEMA` declares it and when it was seen."""
    parsed = with_parsed_json(
        messages, "envelope", "msg_value", "struct<after map<string, string>>"
    )
    fields = parsed.select(
        "arrived_at", F.explode("envelope.after").alias("field_name", "value")
    )
    return fields.groupBy(
        "field_name",
        F.col("field_name").isin(*column_names(ROW_SCHEMA)).alias("declared"),
    ).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def event_versions(decoded: DataFrame) -> DataFrame:
    """Build each event's SCD Type 2 history in LSN order, with each version's validity period and closing operation."""
    changes = sequenced_changes(decoded).drop("user_id", "event_type", "event_ts")
    deduplicated = (
        changes.groupBy("event_id", "lsn")
        .agg(earliest_copy(changes).alias("first"))
        .select("first.*")
    )
    is_version = F.col("op") != DELETE
    versioned = add_running_aggregates(
        materialize(deduplicated.drop("topic_partition", "topic_offset")),
        ["event_id"],
        ["lsn"],
        versions=RunningTotal(is_version.cast("int")),
        closing=Lead(F.struct("arrived_at", "op")),
    )
    return versioned.filter(is_version).select(
        "event_id",
        F.col("versions").cast("int").alias("version_number"),
        "lsn",
        "op",
        "content_id",
        "duration_ms",
        "device",
        F.col("arrived_at").alias("valid_from"),
        F.col("closing.arrived_at").alias("valid_to"),
        F.col("closing.op").alias("closed_by"),
    )
