"""Content and audience reports over the full source history."""

from pyspark.sql import DataFrame, SparkSession

from playtide.operators.overlap import find_nearest_audiences
from playtide.reports import audience, engagement, estimates, leaderboards, relations
from playtide.runtime import create_work_folder
from playtide.sources.dataset import Dataset
from playtide.storage.table import Table


def content_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event count, distinct users, watch time and mean engagement percentage per content item."""
    dataset = Dataset(spark, data_dir)
    return engagement.daily_engagement(dataset.events(), dataset.catalog())


def engagement_by_type_and_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by content type, event type and device, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return engagement.engagement_cube(dataset.events(), dataset.catalog())


def top_content_by_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top content items by watch time for each day and content type."""
    dataset = Dataset(spark, data_dir)
    return engagement.most_watched(dataset.events(), dataset.catalog())


def content_completion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure viewer drop-off as the share of plays reaching each 10% milestone of a content item."""
    dataset = Dataset(spark, data_dir)
    return engagement.completion_curve(dataset.events(), dataset.catalog())


def play_to_finish_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who started, finished and replayed each content item."""
    return engagement.finish_funnel(Dataset(spark, data_dir).events())


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent plays per content item, for capacity planning."""
    return engagement.peak_plays(Dataset(spark, data_dir).events())


def payload_referrer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and playback stalls by referrer and app version."""
    return engagement.referrer_traffic(Dataset(spark, data_dir).source_rows())


def leaderboard_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long and how high each content item ranked on the ten-minute leaderboard."""
    return leaderboards.board_tenure(Dataset(spark, data_dir).events())


def leaderboard_without_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten-minute leaderboards, excluding event bursts that bots can use to inflate a title's rank."""
    return leaderboards.burst_filtered_leaderboards(Dataset(spark, data_dir).events())


def user_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity metrics, top content item and last known device."""
    return audience.user_profiles(Dataset(spark, data_dir).events())


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 1-day, 7-day and 28-day active user counts and new user counts per day."""
    return audience.rolling_active_users(Dataset(spark, data_dir).events())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for each weekly cohort of new users."""
    return audience.weekly_retention(Dataset(spark, data_dir).events())


def next_content_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transitions from each content item to the next one played, for up-next suggestions."""
    return relations.play_transitions(Dataset(spark, data_dir).events())


def content_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each content item by its centrality in the play transition graph."""
    return relations.flow_scores(Dataset(spark, data_dir).events())


def similar_content_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each content item's ten nearest neighbours by audience overlap, for related-content recommendations."""
    return find_nearest_audiences(Dataset(spark, data_dir).events())


def content_audience_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster content items that are connected by high audience overlap."""
    return relations.audience_clusters(Dataset(spark, data_dir).events())


def approx_content_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a user sketch per content item and day, then estimate weekly reach from the sketches alone."""
    sketch_table = Table(
        create_work_folder(spark, "reach"), estimates.REACH_SUMMARY_SCHEMA
    )
    sketch_table.replace(
        estimates.daily_reach_summaries(Dataset(spark, data_dir).events())
    )
    return estimates.weekly_reach(sketch_table.read())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of watch time per content type and event type."""
    dataset = Dataset(spark, data_dir)
    return estimates.duration_quantiles(dataset.events(), dataset.catalog())


def approx_heavy_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy hitters: content items that become hot keys in the serving store."""
    return estimates.heavy_hitters(Dataset(spark, data_dir).events())
