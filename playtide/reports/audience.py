"""User profile, activity and retention reports.

Window functions here run over one row per user and day or week, so the date range bounds their partition size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.arithmetic import truncating_div
from playtide.functions.clock import utc_date, week_start
from playtide.functions.metrics import engagement_seconds

ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def active_days(events: DataFrame) -> DataFrame:
    """Return one row per user and UTC date with at least one event."""
    return events.select("user_id", utc_date("event_ts").alias("event_date")).distinct()


def user_profiles(events: DataFrame) -> DataFrame:
    """Return each user's activity metrics, top content item and last known device."""
    device_event = F.when(
        F.col("device").isNotNull(), F.struct("event_ts", "event_id", "device")
    )
    activity = events.groupBy("user_id").agg(
        F.count("*").alias("event_count"),
        F.size(F.collect_set(utc_date("event_ts"))).cast("bigint").alias("active_days"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        engagement_seconds(F.sum("duration_ms")).alias("engagement_seconds"),
        F.max(device_event)["device"].alias("last_device"),
    )
    top_content = F.min(F.struct(-F.col("count"), "content_id"))["content_id"]
    counts = events.groupBy("user_id", "content_id").count()
    content_stats = counts.groupBy("user_id").agg(
        F.count("*").alias("contents"), top_content.alias("top_content_id")
    )
    return activity.join(content_stats, "user_id").select(
        "user_id",
        "event_count",
        "contents",
        "active_days",
        "first_event_ts",
        "last_event_ts",
        "engagement_seconds",
        "top_content_id",
        "last_device",
    )


def rolling_active_users(
    events: DataFrame, window_days: tuple[int, ...] = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Return exact rolling active user counts and new user counts for each day with events.

    On any date, a user is counted once, through their most recent active day. Active days are aggregated by how
    long they remain the most recent, so only the counts are exploded over the following days, not per-user rows.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_until_next = F.datediff(F.lead("event_date").over(user_window), "event_date")
    intervals = active_days(events).select(
        "event_date",
        F.least(days_until_next, F.lit(max(window_days))).alias("stay"),
        F.lag("event_date").over(user_window).isNull().alias("is_first"),
    )
    interval_counts = intervals.groupBy("event_date", "stay", "is_first").count()
    exploded = interval_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("stay") - 1))
    )
    age_days = F.col("age")
    user_count = F.col("count")
    return (
        exploded.groupBy(F.date_add("event_date", age_days).alias("event_date"))
        .agg(
            F.min(age_days).alias("youngest"),
            *(
                F.sum(F.when(age_days < days, user_count)).alias(f"users_{days}d")
                for days in window_days
            ),
            F.sum(
                F.when(F.col("is_first") & (age_days == 0), user_count).otherwise(0)
            ).alias("new_users"),
        )
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention rates, grouping users into cohorts by their first active week."""
    user_weeks = events.select(
        "user_id", week_start(utc_date("event_ts")).alias("week")
    ).distinct()
    weeks_later = truncating_div(F.datediff("week", "cohort_week"), 7).cast("int")
    # Every user is active in their first week, so the maximum weekly count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_later",
            cohort_size.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )
