"""Compare approximate results with exact values, using groups large enough to make the sketches lossy."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playtide.functions.clock import timestamp_literal
from playtide.operators.membership import IdBloomFilter
from playtide.plans import load_reference_sql
from playtide.plans.backfills import approx_seen_filter
from playtide.plans.reports import (
    approx_content_reach,
    approx_duration_quantiles,
    approx_heavy_content,
    content_flow_rank,
)
from playtide.reports.estimates import (
    daily_reach_summaries,
    heavy_hitters,
    weekly_reach,
)
from tests.brute_force import reference_page_rank
from tests.support import START, assert_same_rows, run_sql, collect_tuples


def test_weekly_reach_is_exact_at_low_cardinality(spark, awkward_dir):
    exact_sql = """
        SELECT content_id, date_trunc('week', event_ts)::DATE AS monday, count(*) AS events,
               count(DISTINCT event_ts::DATE) AS dates, count(DISTINCT user_id) AS users
        FROM engagement_events GROUP BY ALL
    """
    assert_same_rows(
        approx_content_reach(spark, awkward_dir), run_sql(awkward_dir, exact_sql)
    )


def test_weekly_reach_deduplicates_returning_users_at_high_cardinality(spark):
    events = spark.range(600_000).select(
        (F.col("id") % 4).alias("content_id"),
        (F.col("id") % 200_000).alias("user_id"),
        F.timestamp_add(
            "HOUR", (F.col("id") % 3 * 24).cast("int"), timestamp_literal(START)
        ).alias("event_ts"),
    )
    reach = collect_tuples(
        weekly_reach(daily_reach_summaries(events)),
        "event_count",
        "active_days",
        "approx_users",
    )
    assert reach == [(150_000, 3, pytest.approx(50_000, rel=0.05))] * 4


def test_duration_quantile_rank_error_is_within_one_percent(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    groups = defaultdict(list)
    durations_sql = (
        load_reference_sql("enrich_full_history")
        + " WHERE duration_ms IS NOT NULL ORDER BY duration_ms"
    )
    history = run_sql(data_dir, durations_sql)
    for content_type, event_type, duration in collect_tuples(
        history, "content_type", "event_type", "duration_ms"
    ):
        groups[content_type, event_type].append(duration)
    rows = collect_tuples(approx_duration_quantiles(spark, data_dir))
    assert len(rows) == 3 * len(groups)
    for content_type, event_type, percentile, count, estimate in rows:
        values = groups[content_type, event_type]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = count / 100 + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def assert_heavy_within_bounds(rows, exact_counts: Counter):
    daily_totals = Counter()
    for (day, _), count in exact_counts.items():
        daily_totals[day] += count
    assert {
        key
        for key, count in exact_counts.items()
        if 100 * count >= daily_totals[key[0]]
    } <= {row[:2] for row in rows}
    for day, content_id, total, estimate in rows:
        assert total == daily_totals[day] <= 200 * exact_counts[day, content_id]
        assert abs(estimate - exact_counts[day, content_id]) <= math.ceil(total / 400)


def test_approx_heavy_content_is_within_error_bounds(spark, awkward_dir):
    exact_counts = Counter(
        collect_tuples(
            run_sql(
                awkward_dir, "SELECT event_ts::DATE, content_id FROM engagement_events"
            )
        )
    )
    assert_heavy_within_bounds(
        collect_tuples(approx_heavy_content(spark, awkward_dir)), exact_counts
    )


def test_detects_heavy_hitters_in_long_tail_distribution(spark):
    bucket = F.col("id") % 1000
    content_col = (
        F.when(bucket < 333, 1)
        .when(bucket < 343, 2)
        .when(bucket < 347, 3)
        .otherwise(F.col("id") + 10)
    )
    events = spark.range(300_000).select(
        content_col.alias("content_id"), timestamp_literal(START).alias("event_ts")
    )
    exact_counts = Counter(
        (START.date(), content_id)
        for (content_id,) in collect_tuples(events, "content_id")
    )
    assert_heavy_within_bounds(collect_tuples(heavy_hitters(events)), exact_counts)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    IdBloomFilter.build(spark.range(0, 100_000, 2).toDF("event_id"), folder / "filter")
    membership = IdBloomFilter.load(folder / "filter").screen(
        spark.range(100_000).toDF("event_id")
    )
    positives_by_parity = Counter(
        event_id % 2
        for event_id, maybe_seen in collect_tuples(membership)
        if maybe_seen
    )
    assert positives_by_parity[0] == 50_000 and positives_by_parity[1] < 500


def test_seen_filter_matches_unexpired_markers(spark, awkward_dir):
    unexpired_ids = {
        event_id
        for (event_id,) in collect_tuples(
            run_sql(awkward_dir, load_reference_sql("seen_ledger_expiry")), "event_id"
        )
    }
    ids = collect_tuples(run_sql(awkward_dir, "SELECT id FROM engagement_events"))
    rows = collect_tuples(approx_seen_filter(spark, awkward_dir))
    assert_same_rows(
        [(event_id, seen) for event_id, _, seen in rows],
        [(id_, id_ in unexpired_ids) for (id_,) in ids],
    )
    assert all(maybe_seen for _, maybe_seen, seen in rows if seen)


def test_content_flow_rank_matches_reference_page_rank(spark, awkward_dir):
    transitions = run_sql(awkward_dir, load_reference_sql("next_content_transitions"))
    expected = reference_page_rank(
        collect_tuples(transitions, "from_content_id", "to_content_id", "next_share"),
        20,
    )
    assert dict(collect_tuples(content_flow_rank(spark, awkward_dir))) == pytest.approx(
        expected, rel=1e-10
    )
