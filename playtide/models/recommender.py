"""Recommend unseen content from the communities represented in a user's history.

Label propagation on the bipartite user-content interaction graph clusters content into communities.
It needs no item-item pairs, so training is linear in the size of the history.

Each item a user has seen adds one vote, split across its community in proportion to audience size.
Additional popularity votes are split across all items in the same way. Each list thus has the same order
for all users, so the exact top-k unseen items are in the prefixes of the global list and the user's community lists.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions.arithmetic import truncating_div
from playtide.operators.joins import lookup_join
from playtide.operators.ranking import top_per_group
from playtide.operators.sequences import RunningTotal, add_running_aggregates
from playtide.runtime import materialize, materialize_with_metric

PROPAGATION_STEPS = 4

# Weight of global popularity, relative to one vote for each item that the user has seen.
POPULARITY_VOTES = 10

_GLOBAL_LIST_KEY = "all"
_RANKS_PER_PAGE = 32
_USER_CONTENT_KEY = ["user_id", "content_id"]


class HitRateReport(NamedTuple):
    """Hit rates of the recommendations and the baseline among users who later interacted with unseen content."""

    judged_users: int
    hit_share: float | None
    baseline_hit_share: float | None


@dataclass(frozen=True)
class Recommender:
    """`contents` holds each item's audience size (`degree`) and `community`; `pages` holds the paginated rankings."""

    seen: DataFrame
    contents: DataFrame
    pages: DataFrame

    @classmethod
    def train(cls, events: DataFrame) -> Recommender:
        seen, edge_count = materialize_with_metric(
            events.select(*_USER_CONTENT_KEY).distinct(),
            F.greatest(F.count("*"), F.lit(1)),
        )
        user_degrees, content_degrees = (
            materialize(seen.groupBy(key).agg(F.count("*").alias("degree")))
            for key in _USER_CONTENT_KEY
        )
        contents = content_degrees.withColumn("community", F.col("content_id"))
        for _ in range(PROPAGATION_STEPS):
            users = _assign_communities(seen, contents, user_degrees, edge_count)
            contents = _assign_communities(seen, users, content_degrees, edge_count)
        return cls(
            seen, contents, materialize(_build_ranked_pages(contents, edge_count))
        )

    def recommend(self, places: int = 10) -> DataFrame:
        """Return each user's top `places` unseen items, or all of them if there are fewer."""
        seen_counts = (
            lookup_join(self.seen, self.contents, "content_id")
            .groupBy("user_id", "community")
            .count()
        )
        seen_counts = seen_counts.withColumn(
            "community", F.col("community").cast("string")
        )
        candidates = self._heads(seen_counts.union(self._whole_histories()), places)
        return self._best_unseen(
            candidates.groupBy(*_USER_CONTENT_KEY).agg(F.max("score").alias("score")),
            places,
        )

    def most_popular(self, places: int = 10) -> DataFrame:
        """Return the popularity baseline: each user's unseen items with the largest audiences."""
        return self._best_unseen(self._heads(self._whole_histories(), places), places)

    def evaluate(
        self, recommendations: DataFrame, holdout_events: DataFrame, places: int = 10
    ) -> HitRateReport:
        known_content_pairs = (
            holdout_events.select(*_USER_CONTENT_KEY)
            .distinct()
            .join(self.contents, "content_id", "left_semi")
        )
        new_pairs = known_content_pairs.join(self.seen, _USER_CONTENT_KEY, "left_anti")
        for name, recommended in (
            ("hit", recommendations),
            ("baseline_hit", self.most_popular(places)),
        ):
            new_pairs = new_pairs.join(
                recommended.select(*_USER_CONTENT_KEY, F.lit(1).alias(name)),
                _USER_CONTENT_KEY,
                "left",
            )
        user_hits = (
            new_pairs.fillna(0)
            .groupBy("user_id")
            .agg(F.max("hit").alias("hit"), F.max("baseline_hit").alias("base"))
        )
        known_user_hits = user_hits.join(
            self.seen.select("user_id").distinct(), "user_id"
        )
        return HitRateReport(
            *known_user_hits.agg(F.count("*"), F.avg("hit"), F.avg("base")).first()
        )

    def _whole_histories(self) -> DataFrame:
        return self.seen.groupBy(
            "user_id", F.lit(_GLOBAL_LIST_KEY).alias("community")
        ).count()

    def _heads(self, seen_counts: DataFrame, places: int) -> DataFrame:
        """Score the top `count + places` candidates of each list, so `places` remain after seen items are removed."""
        depth = F.col("count") + places
        user_pages = seen_counts.withColumn(
            "number",
            F.explode(F.sequence(F.lit(0), truncating_div(depth - 1, _RANKS_PER_PAGE))),
        )
        page_limit = F.least(
            depth - F.col("number") * _RANKS_PER_PAGE, F.lit(_RANKS_PER_PAGE)
        ).cast("int")
        votes = F.when(F.col("community") == _GLOBAL_LIST_KEY, 0).otherwise(
            F.col("count")
        )
        page_requests = user_pages.select(
            "user_id",
            _page_key(F.col("number")),
            page_limit.alias("on_page"),
            votes.alias("votes"),
        )
        score = F.col("votes") * F.col("share") + POPULARITY_VOTES * F.col(
            "overall_share"
        )
        return (
            lookup_join(materialize(page_requests), self.pages, "page")
            .select(
                "user_id", "votes", F.inline(F.slice("entries", 1, F.col("on_page")))
            )
            .select(*_USER_CONTENT_KEY, score.alias("score"))
        )

    def _best_unseen(self, candidates: DataFrame, places: int) -> DataFrame:
        unseen = candidates.join(self.seen, _USER_CONTENT_KEY, "left_anti")
        top_items = top_per_group(
            unseen, ["user_id"], [F.desc("score"), "content_id"], places
        )
        return top_items.select("user_id", "place", "content_id", "score")


def _assign_communities(
    seen: DataFrame, neighbours: DataFrame, nodes: DataFrame, edge_count: int
) -> DataFrame:
    """Assign each user or item to the neighbouring community with the highest modularity gain (actual minus expected edges)."""
    neighbour_key = neighbours.columns[0]
    node_key = nodes.columns[0]
    community_edges = (
        lookup_join(seen, _with_community_volumes(neighbours), neighbour_key)
        .groupBy(node_key, "community", "volume")
        .count()
    )
    modularity_gain = F.col("count") - F.col("degree") * (F.col("volume") / edge_count)
    best_community = F.max_by(
        "community", F.struct(modularity_gain, "community")
    ).alias("community")
    return materialize(
        lookup_join(community_edges, nodes, node_key)
        .groupBy(node_key, "degree")
        .agg(best_community)
    )


def _with_community_volumes(nodes: DataFrame) -> DataFrame:
    return lookup_join(
        nodes,
        nodes.groupBy("community").agg(F.sum("degree").alias("volume")),
        "community",
    )


def _build_ranked_pages(contents: DataFrame, edge_count: int) -> DataFrame:
    """Build paginated per-community and global rankings by descending audience size, breaking ties by lowest id."""
    community_items = _with_community_volumes(contents).withColumn(
        "community", F.col("community").cast("string")
    )
    global_items = contents.withColumns(
        {"community": F.lit(_GLOBAL_LIST_KEY), "volume": F.lit(edge_count)}
    )
    all_items = materialize(
        community_items.unionByName(global_items).withColumn(
            "negated_degree", -F.col("degree")
        )
    )
    ranked = add_running_aggregates(
        all_items,
        ["community"],
        ["negated_degree", "content_id"],
        rank=RunningTotal(F.lit(1)),
    )
    shares = (F.col("degree") / F.col("volume")).alias("share"), (
        F.col("degree") / edge_count
    ).alias("overall_share")
    entries = F.sort_array(
        F.collect_list(F.struct("rank", "content_id", *shares))
    ).alias("entries")
    return ranked.groupBy(
        _page_key(truncating_div(F.col("rank") - 1, _RANKS_PER_PAGE))
    ).agg(entries)


def _page_key(number: Column) -> Column:
    return F.concat_ws("/", "community", number).alias("page")
