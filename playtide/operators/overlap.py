"""Exact audience overlap between content items, robust to skew from high-degree users.

A user with d items contributes d * d pairs. Users up to a fixed degree (`max_breadth`) are counted
directly, which is linear in the data. High-degree (*broad*) users, such as a crawler that touches
the whole catalog, are never exploded into pairs. They are joined only to candidates that could still
qualify, and pairs that share only broad users are found through a few representative items per user.

When broad users touch different items, there are many representatives. A bitmask of each item's
highest-degree users then gives lower and upper bounds on an overlap. Comparing items with adjacent
masks yields a cheap similarity threshold, and pairs whose upper bound is below it are pruned in the
task that generates them.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions.arithmetic import truncating_div
from playtide.operators.graphs import connected_components
from playtide.operators.joins import lookup_join, skew_join
from playtide.operators.ranking import top_overall, top_per_group
from playtide.operators.sequences import RunningTotal, add_running_aggregates
from playtide.runtime import (
    materialize,
    materialize_with_metric,
    collect_scalars,
    get_shuffle_partitions,
)

MAX_DIRECT_BREADTH = 256

# Number of users tracked in the bitmask, and number of items with adjacent masks that are compared first.
MASKED_USERS = 63
NEIGHBOURS = 64

# The candidate join salts a broad user's items into blocks of this size, capped at a few blocks per task.
SEEKERS_PER_BLOCK, BLOCKS_PER_TASK = 64, 4

# Bounds are compared as doubles, and loosened by this factor so that rounding never prunes a pair.
_ROUNDING_FACTOR = 1 - 1e-9

# Content id, audience size and broad user count for each side of a pair.
_CONTENT_COLUMNS = ("content_id", "users", "broad_users")
_PARTNER_COLUMNS = ("partner_id", "partner_users", "partner_broad_users")


def find_nearest_audiences(
    events: DataFrame,
    places: int = 10,
    min_shared: int = 2,
    max_breadth: int = MAX_DIRECT_BREADTH,
) -> DataFrame:
    """Return each item's nearest neighbours by audience Jaccard similarity, breaking ties by lowest id."""

    def rank_by_similarity(pairs: DataFrame) -> DataFrame:
        qualified = pairs.filter(F.col("shared_users") >= min_shared)
        scored = qualified.withColumn(
            "similarity", _jaccard_similarity(F.col("shared_users"))
        )
        return top_per_group(
            scored, ["content_id"], [F.desc("similarity"), "partner_id"], places
        )

    audiences = _Audiences(events, min_shared, max_breadth)
    pairs = _symmetrize_pairs(audiences.direct_pairs())
    if audiences.any_broad:
        pairs = materialize(pairs)
        lower_bounds = _max_overlap_per_pair(
            pairs.unionByName(audiences.neighbour_pairs().select(*pairs.columns))
        )
        kth_nearest = rank_by_similarity(lower_bounds).filter(F.col("place") == places)
        thresholds = kth_nearest.select(
            "content_id", F.col("similarity").alias("floor")
        )
        pairs = audiences.completed(
            pairs,
            materialize(thresholds.withColumn("settled", F.lit(False))),
            places + 1,
        )
    return rank_by_similarity(pairs).select(
        "content_id",
        "place",
        F.col("partner_id").alias("similar_content_id"),
        "shared_users",
        "similarity",
    )


def find_audience_links(
    events: DataFrame,
    min_shared: int,
    min_similarity: Fraction,
    max_breadth: int = MAX_DIRECT_BREADTH,
) -> DataFrame:
    """Return edges (`content_id`, `partner_id`) with the same connected components as the full similarity graph."""
    overlap = F.col("shared_users")
    is_similar = (
        overlap * min_similarity.denominator
        >= _union_size(overlap) * min_similarity.numerator
    )

    def select_edges(pairs: DataFrame) -> DataFrame:
        return pairs.filter((overlap >= min_shared) & is_similar).select(
            "content_id", "partner_id"
        )

    audiences = _Audiences(events, min_shared, max_breadth)
    pairs = audiences.direct_pairs(min_size_ratio=float(min_similarity))
    if not audiences.any_broad:
        return select_edges(pairs)
    # The largest component formed by neighbour pairs is already connected, so it needs no more internal edges.
    backward_edges = select_edges(
        audiences.neighbour_pairs().filter("partner_is_earlier")
    )
    seed_edges = materialize(
        backward_edges.groupBy("content_id").agg(
            F.min("partner_id").alias("partner_id")
        )
    )
    nodes = audiences.sizes.select(F.col("content_id").alias("node"))
    components = materialize(
        connected_components(nodes, seed_edges.toDF("source", "target"))
    )
    (largest_component,) = collect_scalars(
        components, F.max(F.struct("size", "component"))["component"]
    )
    in_largest = (F.col("component") == largest_component).alias("settled")
    thresholds = components.select(
        F.col("node").alias("content_id"),
        F.lit(float(min_similarity)).alias("floor"),
        in_largest,
    )
    return select_edges(
        audiences.completed(_symmetrize_pairs(pairs), thresholds, representatives=1)
    ).union(seed_edges)


class _Audiences:
    def __init__(self, events: DataFrame, min_shared: int, max_breadth: int):
        self.min_shared = min_shared
        members = materialize(events.select("user_id", "content_id").distinct())
        user_degrees = members.groupBy("user_id").agg(F.count("*").alias("breadth"))
        broad, self.any_broad = materialize_with_metric(
            user_degrees.filter(F.col("breadth") > max_breadth), F.count("*") > 0
        )
        # After this join, `breadth` is non-null only for broad users.
        members = lookup_join(members, broad, "user_id")
        sizes = members.groupBy("content_id").agg(
            F.count("*").alias("users"), F.count("breadth").alias("broad_users")
        )
        self.sizes = materialize(sizes)
        self.members = lookup_join(members, self.sizes, "content_id").filter(
            F.col("users") >= min_shared
        )
        if self.any_broad:
            top_users = top_overall(
                broad, [F.col("breadth"), F.bitwise_not("user_id")], MASKED_USERS
            )
            user_bits = top_users.select(
                "user_id", F.expr(f"shiftleft(1L, {MASKED_USERS} - place)").alias("bit")
            )
            broad_members = self.members.filter(F.col("breadth").isNotNull())
            self.broad = materialize(
                broad_members.join(F.broadcast(user_bits), "user_id", "left").fillna(
                    0, ["bit"]
                )
            )

    def neighbour_pairs(self) -> DataFrame:
        """Return pairs that are close in mask order, with their bitmask overlap as a lower bound on shared users."""
        masks = materialize(
            self.broad.groupBy(*_CONTENT_COLUMNS).agg(F.sum("bit").alias("mask"))
        )
        ordered = add_running_aggregates(
            masks, [], ["mask", "users", "content_id"], position=RunningTotal(F.lit(1))
        )
        # Assign each item to two overlapping windows, so that a boundary never separates it from its neighbours.
        window_id = F.explode(
            F.array(
                *(
                    truncating_div(F.col("position"), NEIGHBOURS // 2) + offset
                    for offset in (0, 1)
                )
            )
        )
        contents = F.collect_list(
            F.struct(*_CONTENT_COLUMNS, "mask", "position")
        ).alias("contents")
        windows = ordered.withColumn("run", window_id).groupBy("run").agg(contents)
        is_earlier = (F.col("other.position") < F.col("own.position")).alias(
            "partner_is_earlier"
        )
        overlap = (
            F.bit_count(F.col("own.mask").bitwiseAND(F.col("other.mask")))
            .cast("bigint")
            .alias("shared_users")
        )
        partner_cols = (
            F.col("other")[name].alias(alias)
            for name, alias in zip(_CONTENT_COLUMNS, _PARTNER_COLUMNS)
        )
        return (
            windows.select("contents", F.explode("contents").alias("own"))
            .select("own", F.explode("contents").alias("other"))
            .select(
                *(f"own.{name}" for name in _CONTENT_COLUMNS),
                *partner_cols,
                overlap,
                is_earlier,
            )
            .filter(F.col("content_id") != F.col("partner_id"))
        )

    def direct_pairs(self, min_size_ratio: float = 0.0) -> DataFrame:
        """Return pairs in one direction, with their count of shared users excluding broad users.

        An item is paired only with those after it in audience size order, as far as `min_size_ratio` allows.
        """
        regular_members = self.members.filter(F.col("breadth").isNull())
        sorted_items = F.sort_array(
            F.collect_list(F.struct("users", "content_id", "broad_users"))
        )
        by_user = regular_members.repartition(
            get_shuffle_partitions(regular_members.sparkSession), "user_id"
        ).groupBy("user_id")
        larger_items = F.slice("contents", F.col("index") + 2, F.size("contents"))
        if min_size_ratio:
            larger_items = F.filter(
                larger_items,
                lambda other: F.col("own.users")
                >= other["users"] * min_size_ratio * _ROUNDING_FACTOR,
            )
        return (
            by_user.agg(sorted_items.alias("contents"))
            .select("contents", F.posexplode("contents").alias("index", "own"))
            .select("own", F.explode(larger_items).alias("other"))
            .select(
                "own.*",
                *(
                    F.col("other")[name].alias(alias)
                    for name, alias in zip(_CONTENT_COLUMNS, _PARTNER_COLUMNS)
                ),
            )
            .groupBy(*_CONTENT_COLUMNS, *_PARTNER_COLUMNS)
            .agg(F.count("*").alias("shared_users"))
        )

    def completed(
        self, direct_pairs: DataFrame, thresholds: DataFrame, representatives: int
    ) -> DataFrame:
        """Return exact overlaps for pairs that can reach their item's similarity threshold (`floor`, default 0).

        Items marked `settled` generate no new candidates, but can still appear as partners of other items.
        """
        broad_pairs = self._pairs_through_broad_users(
            thresholds, representatives
        ).withColumn("shared_users", F.lit(0))
        pairs = _max_overlap_per_pair(direct_pairs.unionByName(broad_pairs))

        max_overlap = F.col("shared_users") + F.least(
            "broad_users", "partner_broad_users"
        )
        can_qualify = (max_overlap >= self.min_shared) & (
            _jaccard_similarity(max_overlap) >= _similarity_lower_bound()
        )
        candidates = materialize(
            pairs.join(thresholds, "content_id", "left")
            .filter(can_qualify)
            .drop("floor", "settled")
        )
        with_counts = candidates.join(
            _shared_broad_users(candidates, self.broad),
            ["content_id", "partner_id"],
            "left",
        )
        return with_counts.withColumn(
            "shared_users",
            F.col("shared_users") + F.coalesce("shared_broad_users", F.lit(0)),
        )

    def _pairs_through_broad_users(
        self, thresholds: DataFrame, representatives: int
    ) -> DataFrame:
        """Generate candidates for the pairs that share only broad users.

        Given a pair's lowest-degree shared user, the overlap depends only on which higher-degree
        users the partner has. Among that user's items with the same set of higher-degree users, the
        smallest audiences have the highest similarity to any item, so only they are kept as
        representatives. The top user's items form one such group, and the second user's form two.
        """
        # A running sum of 100-bit hashes fingerprints each prefix of an item's user list.
        high_bits = F.xxhash64("user_id")
        low_bits = F.shiftrightunsigned(F.xxhash64("user_id", F.lit(1)), 28)
        prefixes = add_running_aggregates(
            self.broad.withColumn("narrowness", -F.col("breadth")),
            ["content_id"],
            ["narrowness", "user_id"],
            users_so_far=RunningTotal(F.lit(1)),
            mask=RunningTotal(F.col("bit")),
            high_hash=RunningTotal(high_bits.cast("decimal(28,0)")),
            low_hash=RunningTotal(low_bits.cast("decimal(28,0)")),
        )
        prefixes = materialize(
            prefixes.filter(F.col("users_so_far") >= self.min_shared)
        )
        unmasked_count = (F.col("users_so_far") - F.bit_count("mask")).alias("unmasked")
        prefixes = (
            lookup_join(prefixes, thresholds, "content_id")
            .fillna(False, ["settled"])
            .select("*", unmasked_count)
        )

        group_cols = ["user_id", "high_hash", "low_hash", "settled"]
        representative_items = top_per_group(
            prefixes, group_cols, ["users", "content_id"], representatives
        )
        probe_items = prefixes.filter(
            ~F.col("settled")
            & (F.col("users_so_far") >= F.col("users") * _similarity_lower_bound())
        )
        max_blocks = BLOCKS_PER_TASK * get_shuffle_partitions(prefixes.sparkSession)
        num_blocks = F.least(
            F.ceil(F.col("breadth") / SEEKERS_PER_BLOCK), F.lit(max_blocks)
        )
        probe_items = probe_items.withColumn(
            "block", F.pmod(F.xxhash64("content_id"), num_blocks)
        )
        partners = representative_items.select(
            "user_id",
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
            *(
                F.col(name).alias(alias)
                for name, alias in zip(_CONTENT_COLUMNS, _PARTNER_COLUMNS)
            ),
            *(F.col(name).alias(f"partner_{name}") for name in ("mask", "unmasked")),
        )
        # This bound never exceeds either side's `users_so_far`, so it also acts as a prefix and length filter.
        max_overlap = F.bit_count(
            F.col("mask").bitwiseAND(F.col("partner_mask"))
        ) + F.least("unmasked", "partner_unmasked")
        can_qualify = (max_overlap >= self.min_shared) & (
            _jaccard_similarity(max_overlap) >= _similarity_lower_bound()
        )
        join_keys = ["user_id", "block"]
        pairs = probe_items.repartition(
            get_shuffle_partitions(prefixes.sparkSession), *join_keys
        ).join(partners, join_keys)
        return pairs.filter(
            (F.col("content_id") != F.col("partner_id")) & can_qualify
        ).select(*_CONTENT_COLUMNS, *_PARTNER_COLUMNS)


def _max_overlap_per_pair(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_CONTENT_COLUMNS, *_PARTNER_COLUMNS).agg(
        F.max("shared_users").alias("shared_users")
    )


def _shared_broad_users(pairs: DataFrame, broad: DataFrame) -> DataFrame:
    """Count each pair's shared broad users by expanding the side with fewer of them and probing the other."""
    content_has_fewer = F.col("broad_users") <= F.col("partner_broad_users")
    oriented_pairs = pairs.filter(
        F.least("broad_users", "partner_broad_users") > 0
    ).select(
        "content_id",
        "partner_id",
        F.when(content_has_fewer, F.col("content_id"))
        .otherwise(F.col("partner_id"))
        .alias("walked"),
        F.when(content_has_fewer, F.col("partner_id"))
        .otherwise(F.col("content_id"))
        .alias("probed"),
    )
    return (
        skew_join(
            oriented_pairs,
            broad.select(F.col("content_id").alias("walked"), "user_id"),
            "walked",
        )
        .join(
            broad.select(F.col("content_id").alias("probed"), "user_id"),
            ["probed", "user_id"],
            "left_semi",
        )
        .groupBy("content_id", "partner_id")
        .agg(F.count("*").alias("shared_broad_users"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    columns = (*_CONTENT_COLUMNS, *_PARTNER_COLUMNS)
    swapped = (
        F.col(name).alias(alias)
        for name, alias in zip((*_PARTNER_COLUMNS, *_CONTENT_COLUMNS), columns)
    )
    return pairs.select(
        F.inline(F.array(F.struct(*columns), F.struct(*swapped))), "shared_users"
    )


def _union_size(overlap: Column) -> Column:
    return F.col("users") + F.col("partner_users") - overlap


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / _union_size(overlap)


def _similarity_lower_bound() -> Column:
    return F.coalesce("floor", F.lit(0.0)) * _ROUNDING_FACTOR
