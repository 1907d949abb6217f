"""Top-k rankings. Each task keeps only its local top k rows, so no ranking sorts a whole group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.payloads import leaderboard_member
from playtide.settings import LEADERBOARD_SIZE


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based rank in `place`.

    Spark optimizes the filter into a window group limit that also runs before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)


def top_overall(df: DataFrame, sort_keys: Sequence[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows by `sort_keys` descending, with a 1-based rank in `place`."""
    top_rows = df.orderBy(*(key.desc() for key in sort_keys)).limit(limit)
    entry = F.struct(
        F.struct(*sort_keys).alias("order"), F.struct(*df.columns).alias("row")
    )
    ranked = top_rows.agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("entries")
    )
    return ranked.select(F.posexplode("entries.row").alias("index", "row")).select(
        (F.col("index") + 1).alias("place"), "row.*"
    )


def top_content(scores: DataFrame, limit: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return a global leaderboard in sorted-set order: score, then id as a string, both descending."""
    return top_overall(
        scores.select("content_id", "score"),
        [F.col("score"), leaderboard_member()],
        limit,
    )


def top_content_per_group(
    scores: DataFrame, group_cols: Sequence[str], limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return a leaderboard for each window or other group, in the same order as `top_content`."""
    return top_per_group(
        scores, group_cols, [F.col("score").desc(), leaderboard_member().desc()], limit
    )


def get_latest_events(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the events with the highest ids, which are the source's most recent inserts."""
    return top_overall(events, [F.col("event_id")], limit)
