"""Content engagement and completion reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.arithmetic import sum_columns
from playtide.functions.clock import utc_date
from playtide.functions.json_values import variant_as_string, with_parsed_json
from playtide.functions.metrics import (
    engagement_hundredths,
    engagement_seconds,
    is_finish,
    is_play,
)
from playtide.functions.payloads import leaderboard_member
from playtide.operators.enrich import filter_measurable_plays, with_content
from playtide.operators.ranking import top_per_group
from playtide.operators.sequences import (
    LagNonNull,
    RunningTotal,
    add_running_aggregates,
)
from playtide.settings import LEADERBOARD_SIZE


def daily_engagement(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return event count, distinct users, watch time and mean engagement percentage per content item and UTC day."""
    pct_hundredths = engagement_hundredths()
    return (
        with_content(
            events.select("content_id", "user_id", "event_ts", "duration_ms"), catalog
        )
        .groupBy("content_id", utc_date("event_ts").alias("event_date"), "content_type")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("users"),
            engagement_seconds(F.sum("duration_ms")).alias("engagement_seconds"),
            F.count(pct_hundredths).alias("rated_events"),
            (F.avg(pct_hundredths) / 100).alias("mean_engagement_pct"),
        )
    )


def engagement_cube(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate engagement over a cube of content type, event type and device.

    `rolled_up` is the grouping ID: bit 4, 2 or 1 is set when that dimension is rolled up rather than null in the
    data. Rows are pre-aggregated per user to shrink the input to the cube's eightfold expansion.
    """
    dimensions = ("content_type", "event_type", "device")
    per_user = with_content(events.drop("event_id", "event_ts"), catalog).groupBy(
        *dimensions, "user_id"
    )
    return (
        per_user.agg(F.count("*").alias("event_count"), *sum_columns("duration_ms"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *sum_columns("event_count"),
            F.count_distinct("user_id").alias("users"),
            engagement_seconds(F.sum("duration_ms")).alias("engagement_seconds"),
        )
        .select("rolled_up", *dimensions, "event_count", "users", "engagement_seconds")
    )


def most_watched(
    events: DataFrame, catalog: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top content items by watch time for each day and content type."""
    daily_totals = (
        events.filter(is_play() & (F.col("duration_ms") > 0))
        .groupBy(utc_date("event_ts").alias("event_date"), "content_id")
        .agg(F.count("*").alias("plays"), *sum_columns("duration_ms"))
    )
    order_by = [F.desc("duration_ms"), leaderboard_member().desc()]
    ranked = top_per_group(
        with_content(daily_totals, catalog),
        ["event_date", "content_type"],
        order_by,
        top_n,
    )
    watch_seconds = engagement_seconds(F.col("duration_ms")).alias("engagement_seconds")
    return ranked.select(
        "event_date", "content_id", "content_type", "place", "plays", watch_seconds
    )


def completion_curve(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the share of plays reaching each 10% milestone of a content item's length."""
    tenth_ms = F.col("length_seconds").cast("bigint") * 100
    milestone_counts = F.array(
        *(
            F.count_if(F.col("duration_ms") >= tenth * tenth_ms)
            for tenth in range(1, 11)
        )
    )
    return (
        filter_measurable_plays(
            events.select("content_id", "event_type", "duration_ms"), catalog
        )
        .groupBy("content_id")
        .agg(F.count("*").alias("plays"), milestone_counts.alias("counts"))
        .select("content_id", "plays", F.posexplode("counts").alias("index", "reached"))
        .select(
            "content_id",
            (F.col("index") + 1).alias("tenth"),
            "plays",
            "reached",
            (F.col("reached") / F.col("plays")).alias("reached_share"),
        )
    )


def finish_funnel(events: DataFrame) -> DataFrame:
    """Count users at each stage of the ordered play, finish and replay funnel, per content item."""
    funnel_events = events.filter(is_play() | is_finish()).select(
        "user_id", "content_id", "event_ts", "event_id", is_finish().alias("finish")
    )
    play_ts = F.when(~F.col("finish"), F.col("event_ts"))
    # Sort plays before finishes on timestamp ties, so a finish at the same instant as a play is counted.
    with_prior_play = add_running_aggregates(
        funnel_events,
        ["user_id", "content_id"],
        ["event_ts", "finish", "event_id"],
        played_at=LagNonNull(play_ts),
    )
    viewers = with_prior_play.groupBy("content_id", "user_id").agg(
        F.min(play_ts).alias("started_at"),
        F.min(
            F.when(F.col("finish") & F.col("played_at").isNotNull(), F.col("event_ts"))
        ).alias("finished_at"),
        F.max(play_ts).alias("last_played_at"),
    )
    return (
        viewers.filter(F.col("started_at").isNotNull())
        .groupBy("content_id")
        .agg(
            F.count("*").alias("starters"),
            F.count("finished_at").alias("finishers"),
            F.count_if(F.col("last_played_at") > F.col("finished_at")).alias(
                "replayers"
            ),
            (F.count("finished_at") / F.count("*")).alias("finish_rate"),
            (
                F.avg(F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6
            ).alias("mean_seconds_to_finish"),
        )
    )


def peak_plays(events: DataFrame) -> DataFrame:
    """Return peak concurrent plays per content item and the time the peak was first reached."""
    ends_at = F.timestamp_micros(
        F.unix_micros("event_ts") + F.col("duration_ms").cast("bigint") * 1000
    )
    start = F.struct(F.col("event_ts").alias("at"), F.lit(1).alias("step"))
    end = F.struct(ends_at.alias("at"), F.lit(-1).alias("step"))
    plays = events.filter(is_play() & (F.col("duration_ms") > 0))
    deltas = plays.select("content_id", "event_id", F.inline(F.array(start, end)))
    # Sort ends before starts on timestamp ties, so back-to-back plays don't overlap.
    concurrency = add_running_aggregates(
        deltas,
        ["content_id"],
        ["at", "step", "event_id"],
        running=RunningTotal(F.col("step")),
    )
    peak = F.min(F.struct((-F.col("running")).alias("negated"), "at"))
    return (
        concurrency.filter(F.col("step") == 1)
        .groupBy("content_id")
        .agg(
            F.count("*").alias("plays"),
            (-peak["negated"]).alias("peak_plays"),
            peak["at"].alias("peak_at"),
        )
    )


def referrer_traffic(source_rows: DataFrame) -> DataFrame:
    """Aggregate events, users and playback stalls by the referrer and app version in the raw payloads."""
    schema = "struct<referrer variant, app variant, player struct<stalls int>>"
    parsed = with_parsed_json(
        source_rows.select("user_id", "raw_payload"), "payload", "raw_payload", schema
    ).select(
        "user_id",
        variant_as_string(F.col("payload.referrer")).alias("referrer"),
        variant_as_string(F.col("payload.app")).alias("app"),
        "payload.player.stalls",
    )
    return parsed.groupBy("referrer", "app").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("users"),
        F.count("stalls").alias("stall_reports"),
        F.coalesce(F.sum("stalls"), F.lit(0)).alias("stalls"),
    )
