"""Refresh the trailing-window leaderboard."""

from datetime import datetime

from pyspark.sql import DataFrame

from playtide.operators.buckets import trailing_scores
from playtide.settings import LEADERBOARD_WINDOW_MINUTES, LEADERBOARD_SIZE
from playtide.sinks.key_value import KeyValueStore, publish
from playtide.storage.board import Leaderboard


def rebuild_leaderboard(
    buckets: DataFrame,
    leaderboard: Leaderboard,
    as_of: datetime,
    minutes: int = LEADERBOARD_WINDOW_MINUTES,
    top_n: int = LEADERBOARD_SIZE,
    store: KeyValueStore | None = None,
) -> DataFrame:
    """Overwrite the leaderboard with all content that has events in the trailing window, and return the top entries."""
    leaderboard.replace(trailing_scores(buckets, as_of, minutes), as_of)
    if store:
        publish(leaderboard.entries(), store)
    return leaderboard.top(as_of, top_n)
