"""Data quality checks for the source table and reconciliation against the stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.arithmetic import sum_columns
from playtide.functions.clock import MINUTE, period_index, shifted, utc_date
from playtide.operators.buckets import bucket_start
from playtide.operators.enrich import with_content
from playtide.operators.sequences import RunningTotal, add_running_aggregates
from playtide.runtime import materialize
from playtide.schemas import EVENT_VALUE_COLUMNS


def daily_faults(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count rows per day for each data quality issue that makes engagement metrics null or misleading."""
    in_catalog = F.col("content_type").isNotNull()
    duration = F.col("duration_ms")
    length = F.col("length_seconds").cast("bigint")
    distinct_actions = F.count_distinct(
        "content_id", "user_id", "event_type", "event_ts"
    )
    return (
        with_content(events.drop("event_id"), catalog)
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(~in_catalog).alias("unknown_content"),
            F.count_if(in_catalog & (length.isNull() | (length <= 0))).alias(
                "unusable_length"
            ),
            F.count_if(duration.isNull()).alias("null_duration"),
            F.count_if(duration < 0).alias("negative_duration"),
            F.count_if((length > 0) & (duration > 1000 * length)).alias("overlong"),
            F.count_if(F.col("device").isNull() | (F.col("device") == "")).alias(
                "no_device"
            ),
            (F.count("*") - distinct_actions).alias("double_submissions"),
        )
    )


def find_mismatches(source: DataFrame, streamed: DataFrame) -> DataFrame:
    """Return events that are missing from one input or whose fields differ. Both inputs must have unique event IDs."""
    joined = source.select(
        "event_id", F.struct(*EVENT_VALUE_COLUMNS).alias("source")
    ).join(
        streamed.select("event_id", F.struct(*EVENT_VALUE_COLUMNS).alias("streamed")),
        "event_id",
        "full",
    )
    expected = F.col("source")
    actual = F.col("streamed")
    diffs = F.concat_ws(
        ",",
        *(
            F.when(~expected[name].eqNullSafe(actual[name]), name)
            for name in EVENT_VALUE_COLUMNS
        ),
    )
    finding = (
        F.when(actual.isNull(), "not_streamed")
        .when(expected.isNull(), "not_in_source")
        .otherwise("differs")
    )
    return joined.filter(~expected.eqNullSafe(actual)).select(
        "event_id",
        finding.alias("finding"),
        F.when(finding == "differs", diffs).alias("differing_fields"),
    )


def find_missing_ranges(source: DataFrame, inserts: DataFrame) -> DataFrame:
    """Return backfill ranges of consecutive minutes that have source events missing from `inserts`."""
    streamed_ids = (
        inserts.select("event_id").distinct().withColumn("streamed", F.lit(True))
    )
    minute_counts = (
        source.join(streamed_ids, "event_id", "left")
        .groupBy(bucket_start())
        .agg(
            F.count_if(F.col("streamed").isNull()).alias("missing_events"),
            F.count("*").alias("source_events"),
        )
    )
    incomplete_minutes = materialize(minute_counts.filter(F.col("missing_events") > 0))
    numbered = add_running_aggregates(
        incomplete_minutes, [], ["bucket_start"], number=RunningTotal(F.lit(1))
    )
    return (
        numbered.groupBy(
            (period_index("bucket_start", MINUTE) - F.col("number")).alias("run")
        )
        .agg(
            F.min("bucket_start").alias("range_start"),
            shifted(F.max("bucket_start"), MINUTE).alias("range_end"),
            *sum_columns("missing_events", "source_events"),
        )
        .drop("run")
    )
