"""Relationships between content items, based on play transitions and audience overlap."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.clock import shifted
from playtide.functions.metrics import is_play
from playtide.operators.graphs import connected_components, page_rank
from playtide.operators.joins import lookup_join
from playtide.operators.overlap import find_audience_links
from playtide.operators.sequences import LagNonNull, add_running_aggregates
from playtide.runtime import materialize


def play_transitions(
    events: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Count transitions between different items in users' consecutive plays, with each transition's probability."""
    plays = events.filter(is_play()).select(
        "user_id", "event_ts", "event_id", "content_id"
    )
    previous_play = LagNonNull(F.struct("content_id", "event_ts"))
    with_previous = add_running_aggregates(
        plays, ["user_id"], ["event_ts", "event_id"], before=previous_play
    )
    content_changed = F.col("content_id") != F.col("before.content_id")
    counts = materialize(
        with_previous.filter(
            content_changed & (F.col("event_ts") <= shifted("before.event_ts", max_gap))
        )
        .groupBy(
            F.col("before.content_id").alias("from_content_id"),
            F.col("content_id").alias("to_content_id"),
        )
        .agg(F.count("*").alias("transitions"))
    )
    outgoing_totals = counts.groupBy("from_content_id").agg(
        F.sum("transitions").alias("departures")
    )
    probability = (F.col("transitions") / F.col("departures")).alias("next_share")
    return lookup_join(counts, outgoing_totals, "from_content_id").select(
        *counts.columns, probability
    )


def flow_scores(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Score content items by running PageRank on the play transition graph."""
    edges = (
        play_transitions(events).drop("transitions").toDF("source", "target", "share")
    )
    return page_rank(edges, iterations).toDF("content_id", "flow_score")


def audience_clusters(
    events: DataFrame, min_shared: int = 3, min_similarity: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Cluster content items into connected components, linking items whose audiences overlap strongly."""
    edges = find_audience_links(events, min_shared, min_similarity).toDF(
        "source", "target"
    )
    nodes = events.select(F.col("content_id").alias("node")).distinct()
    return connected_components(nodes, edges).toDF(
        "content_id", "cluster_id", "cluster_size"
    )
