"""Test the operators that split hot keys against pure Python reference implementations on skewed data."""

import random
import time
from collections import Counter, defaultdict
from contextlib import contextmanager
from fractions import Fraction
from functools import reduce
from itertools import permutations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from playtide.models import recommender
from playtide.operators import overlap, sequences
from playtide.operators.buckets import bucket_lives, bucket_writes
from playtide.operators.graphs import connected_components, page_rank
from playtide.operators.overlap import find_audience_links, find_nearest_audiences
from playtide.operators.quantiles import exact_percentiles
from playtide.operators.sequences import (
    Lead,
    LagNonNull,
    RunningTotal,
    add_running_aggregates,
)
from tests.brute_force import reference_connected_components, reference_page_rank
from tests.support import assert_same_rows, at, make_df, collect_tuples


@pytest.fixture
def short_stretches(monkeypatch):
    monkeypatch.setattr(sequences, "MIN_STRETCH_ROWS", 1)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_are_exact_across_range_boundaries(
    spark, short_stretches, keys
):
    rng = random.Random(1)
    # Values are sparse enough that some ranges contain only nulls, and many rows share a timestamp.
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(50)]),
            at(seconds=rng.choice([0, rng.randrange(99)])),
            n,
            value,
        )
        for n, value in enumerate(
            rng.choice([None] * 150 + [-3, 5]) for _ in range(3000)
        )
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0] if keys else None].append(row)
    expected = []
    for group in groups.values():
        total = previous = None
        for row, next_row in zip(group, [*group[1:], None]):
            total = total if row[3] is None else (total or 0) + row[3]
            expected.append((*row, total, previous, next_row and next_row[2]))
            previous = previous if row[3] is None else row[3]

    value = F.col("value")
    input_df = make_df(spark, rows, "key bigint, t timestamp, id bigint, value bigint")
    result_df = add_running_aggregates(
        input_df,
        keys,
        ["t", "id"],
        total=RunningTotal(value),
        previous=LagNonNull(value),
        following=Lead(F.col("id")),
    )
    assert_same_rows(result_df, expected)


def test_running_aggregates_distribute_large_group_across_partitions(
    spark, short_stretches
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    result_df = add_running_aggregates(
        session.range(20_000), [], ["id"], number=RunningTotal(F.lit(1))
    )
    rows_per_partition = Counter(
        partition_id
        for _, partition_id in collect_tuples(
            result_df.select("number", F.spark_partition_id())
        )
    )
    assert max(rows_per_partition.values()) < 20_000 / 3


def test_running_aggregates_are_planned_quickly_with_thousands_of_ranges(
    spark, short_stretches
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    result_df = add_running_aggregates(
        session.range(280_000), [], ["id"], number=RunningTotal(F.lit(1))
    )
    start_time = time.monotonic()
    result_df._jdf.queryExecution().executedPlan()
    assert time.monotonic() - start_time < 30


def test_percentiles_are_exact_for_groups_much_larger_than_sketch(spark):
    rng = random.Random(2)
    groups = {
        0: [int(rng.lognormvariate(12, 3)) - 1000 for _ in range(150_000)],
        1: [rng.choice([5, 5, 5, 9]) for _ in range(1000)],
        2: [2**60 + n for n in range(200)],
        3: [-7],
    }
    rows = [(group, value) for group, values in groups.items() for value in values] + [
        (3, None),
        (4, None),
    ]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    assert_same_rows(
        exact_percentiles(
            make_df(spark, rows, "g int, v bigint"), "g", "v", percentiles
        ),
        [
            (g, *(sorted(v)[-(-p * len(v) // 100) - 1] for p in percentiles.values()))
            for g, v in groups.items()
        ],
    )


def make_skewed_audiences(seed):
    """Generate audiences from light users of a few adjacent titles, heavier users, and three crawlers of most titles."""
    rng = random.Random(seed)
    audiences = defaultdict(set)
    for user in range(150):
        centre = rng.randrange(60)
        for _ in range(rng.choice([2, 4, 6, 25])):
            audiences[centre + int(rng.gauss(0, 3))].add(user)
    for crawler in (-1, -2, -3):
        for content in rng.sample(range(110), 100):
            audiences[content].add(crawler)
    return audiences


def make_memberships_df(spark, audiences):
    rows = [(user, content) for content, users in audiences.items() for user in users]
    return make_df(spark, rows * 2, "user_id bigint, content_id bigint")


@pytest.mark.parametrize("max_breadth", [0, 4, 30, 1000])
def test_nearest_audiences_are_exact_for_any_max_breadth(spark, max_breadth):
    audiences = make_skewed_audiences(max_breadth)
    expected = []
    for content, users in audiences.items():
        overlaps = [
            (len(users & other_users), len(users | other_users), other)
            for other, other_users in audiences.items()
        ]
        candidates = [
            (-Fraction(shared, union_size), other, shared)
            for shared, union_size, other in overlaps
            if shared >= 2 and other != content
        ]
        expected += [
            (content, rank, other, shared, float(-neg_jaccard))
            for rank, (neg_jaccard, other, shared) in enumerate(
                sorted(candidates)[:5], 1
            )
        ]
    assert_same_rows(
        find_nearest_audiences(
            make_memberships_df(spark, audiences), places=5, max_breadth=max_breadth
        ),
        expected,
    )


@pytest.mark.parametrize("max_breadth", [0, 4, 30, 1000])
def test_audience_links_yield_same_components_as_all_similar_pairs(spark, max_breadth):
    audiences = make_skewed_audiences(max_breadth)
    threshold = Fraction(1, 2)
    similar_pairs = {
        (a, b)
        for a, b in permutations(audiences, 2)
        if len(audiences[a] & audiences[b])
        >= max(3, threshold * len(audiences[a] | audiences[b]))
    }
    links = collect_tuples(
        find_audience_links(
            make_memberships_df(spark, audiences), 3, threshold, max_breadth
        )
    )
    assert set(links) <= similar_pairs
    assert_same_rows(
        reference_connected_components(audiences, links),
        reference_connected_components(audiences, similar_pairs),
    )


def test_link_count_is_linear_for_large_crawled_catalog(spark):
    crawler_events_df = spark.range(60_000).selectExpr(
        "id % 3 AS user_id", "id DIV 3 AS content_id"
    )
    assert (
        find_audience_links(crawler_events_df, 3, Fraction(1, 5)).count() == 20_000 - 1
    )


def test_many_distinct_high_degree_users_yield_few_candidates_and_exact_neighbours(
    spark, monkeypatch
):
    interactions = np.random.default_rng(1).random((1200, 24)) < 0.5
    events_df = make_df(
        spark, np.argwhere(interactions).tolist(), "content_id bigint, user_id bigint"
    )
    shared_counts = interactions.astype(int) @ interactions.T
    similarity = shared_counts / (
        interactions.sum(axis=1)[:, None] + interactions.sum(axis=1) - shared_counts
    ) - 2 * np.eye(len(interactions))
    neighbours = np.argsort(-similarity, axis=1, kind="stable")[:, :10]

    candidate_counts = []
    original_shared_broad_users = overlap._shared_broad_users

    def shared_broad_users_spy(pairs, broad):
        candidate_counts.append(pairs.count())
        return original_shared_broad_users(pairs, broad)

    monkeypatch.setattr(overlap, "_shared_broad_users", shared_broad_users_spy)
    result_df = find_nearest_audiences(events_df).select(
        "content_id", "place", "similar_content_id"
    )
    assert_same_rows(
        result_df,
        [
            (content, index + 1, other)
            for (content, index), other in np.ndenumerate(neighbours)
        ],
    )
    links = collect_tuples(find_audience_links(events_df, 3, Fraction(1, 5)))
    assert {
        size for *_, size in reference_connected_components(range(1200), links)
    } == {1200}
    assert candidate_counts[0] < 0.1 * 1200**2 and candidate_counts[1] < 5 * 1200


@contextmanager
def join_keys_hold_at_most(rows_per_key):
    """Assert that both sides of every join in the block have at most `rows_per_key` rows per join key."""
    original_join, key_count_dfs = DataFrame.join, []

    def join_spy(left, right, on, *how):
        key_count_dfs.extend(
            df.groupBy(on).count().select("count") for df in (left, right)
        )
        return original_join(left, right, on, *how)

    with mock.patch.object(DataFrame, "join", join_spy):
        yield
    assert (
        reduce(DataFrame.union, key_count_dfs).agg(F.max("count")).first()[0]
        <= rows_per_key
    )


def test_hot_minute_bucket_does_not_skew_joins(without_broadcasts):
    rows = [(content_id, at(), at()) for content_id in range(5000)]
    events_df = make_df(
        without_broadcasts,
        rows,
        "content_id bigint, event_ts timestamp, arrived_at timestamp",
    )
    with join_keys_hold_at_most(5000 / 16):
        lifetimes_df = bucket_lives(bucket_writes(events_df))
    assert set(collect_tuples(lifetimes_df, "first_at", "last_at", "event_count")) == {
        (at(), at(), 1)
    }


def test_high_degree_node_does_not_skew_joins(without_broadcasts):
    edges = (
        [(0, n, 1 / 400) for n in range(1, 401)]
        + [(n, 0, 1.0) for n in range(1, 50)]
        + [(500, 501, 1.0)]
    )
    edges_df = make_df(
        without_broadcasts, edges, "source bigint, target bigint, share double"
    )
    with join_keys_hold_at_most(400 / 4):
        scores_df = page_rank(edges_df, iterations=2)
        components_df = connected_components(
            make_df(without_broadcasts, zip(range(502)), "node bigint"),
            edges_df.drop("share"),
        )
    assert dict(collect_tuples(scores_df)) == pytest.approx(
        reference_page_rank(edges, 2), rel=1e-12
    )
    assert_same_rows(
        components_df,
        reference_connected_components(range(502), [edge[:2] for edge in edges]),
    )


def test_most_popular_content_does_not_skew_recommender_joins(
    without_broadcasts, monkeypatch
):
    monkeypatch.setattr(recommender, "PROPAGATION_STEPS", 0)
    events_df = without_broadcasts.range(2000).selectExpr(
        "id DIV 2 AS user_id", "id % 2 * (id % 100) AS content_id"
    )
    model = recommender.Recommender.train(events_df)
    with join_keys_hold_at_most(1000 / 4):
        recommendations_df = model.recommend()
    assert recommendations_df.count() == 1000 * 10


def test_connected_components_handles_long_chain_star_and_isolated_nodes(spark):
    nodes = range(-5, 600)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(500, n) for n in range(400, 520)]
        + [(-2, -1), (-1, -2)]
    )
    edges_df = make_df(spark, edges, "source bigint, target bigint")
    components_df = connected_components(
        make_df(spark, zip(nodes), "node bigint"), edges_df
    )
    assert_same_rows(components_df, reference_connected_components(nodes, edges))


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 1.0), (2, 1, 0.25), (2, 3, 0.75), (3, 1, 1.0)],
        [(1, 2, 0.5), (1, 3, 0.5), (2, 3, 1.0), (4, 5, 1.0)],
    ],
    ids=["no dead ends", "dead ends"],
)
def test_page_rank_runs_exact_number_of_iterations(spark, edges):
    scores_df = page_rank(
        make_df(spark, edges, "source bigint, target bigint, share double"),
        iterations=7,
    )
    assert dict(collect_tuples(scores_df)) == pytest.approx(
        reference_page_rank(edges, 7), rel=1e-12
    )
