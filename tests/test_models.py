"""Test model accuracy on held-out events and behaviour on very small datasets."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from playtide.models import demand
from playtide.models.anomalies import BehaviourBaseline, compute_user_signals
from playtide.models.completion import CompletionModel, label_plays
from playtide.models.recommender import Recommender
from playtide.models.segments import Segmentation, compute_user_features
from playtide.plans import learning
from tests.support import (
    assert_same_rows,
    at,
    make_catalog_df,
    event,
    make_events_df,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


def test_recommendations_exclude_seen_content_and_beat_popularity_baseline(
    spark, data_dir
):
    seen = defaultdict(set)
    held_out = defaultdict(set)
    for user, content, event_ts in collect_tuples(
        run_sql(data_dir, "SELECT user_id, content_id, event_ts FROM engagement_events")
    ):
        (seen if event_ts < learning.TRAINED_UNTIL else held_out)[user].add(content)
    audience_sizes = Counter(
        content for contents in seen.values() for content in contents
    )
    popularity_ranking = sorted(
        audience_sizes, key=lambda content: (-audience_sizes[content], content)
    )

    recommendations = defaultdict(list)
    for user, rank, content, score in sorted(
        collect_tuples(learning.recommend_content(spark, data_dir))
    ):
        assert (
            rank == len(recommendations[user]) + 1
            and content in audience_sizes
            and content not in seen[user]
        )
        assert not recommendations[user] or score <= recommendations[user][-1][1]
        recommendations[user].append((content, score))
    assert {
        user: len(dict(entries)) for user, entries in recommendations.items()
    } == dict.fromkeys(seen, 10)

    hits = sum(
        bool(held_out[user] & dict(entries).keys())
        for user, entries in recommendations.items()
    )
    baseline_hits = sum(
        bool(
            held_out[user]
            & set([c for c in popularity_ranking if c not in seen[user]][:10])
        )
        for user in seen
    )
    assert hits >= 1.05 * baseline_hits


def test_recommender_returns_all_candidates_when_below_limit(spark):
    history = [(1, 1), (1, 2), (1, 3), (2, 1), (3, 2), (3, 3)]
    model = Recommender.train(
        make_events_df(
            spark,
            [event(n, content, user) for n, (user, content) in enumerate(history)],
        )
    )
    recommendations_df = model.recommend()
    assert_same_rows(
        recommendations_df.select("user_id", "content_id"), [(2, 2), (2, 3), (3, 1)]
    )
    # Only user 2 interacts with a candidate. The others interact with seen or unknown content, or are new users.
    held_out_df = make_events_df(
        spark, [event(7, 3, 2), event(8, 1, 1), event(9, 99, 3), event(10, 1, 4)]
    )
    assert model.evaluate(recommendations_df, held_out_df) == (1, 1.0, 1.0)


def test_completion_predictions_beat_base_rate(spark, data_dir):
    base_rate_sql = """
        SELECT avg((duration_ms >= 900 * length_seconds::BIGINT)::INTEGER)
        FROM engagement_events JOIN content_catalog USING (content_id)
        WHERE event_type = 'play' AND duration_ms >= 0 AND length_seconds > 0 AND event_ts < '2026-01-08'
    """
    [(base_rate,)] = collect_tuples(run_sql(data_dir, base_rate_sql))
    rows = collect_tuples(
        learning.predict_play_completion(spark, data_dir), "completed", "probability"
    )
    assert all(0 < probability < 1 for _, probability in rows)
    log_loss = sum(
        -math.log(probability if completed else 1 - probability)
        for completed, probability in rows
    )
    assert log_loss <= 0.95 * sum(
        -math.log(base_rate if completed else 1 - base_rate) for completed, _ in rows
    )


@pytest.mark.parametrize(
    "durations",
    [[], [1], [1, 300_000, 1, 300_000, 5]],
    ids=["no plays", "one outcome", "mixed"],
)
def test_saved_completion_model_ignores_play_duration_and_handles_cold_start(
    spark, folder, durations
):
    def make_plays_df(rows):
        return label_plays(make_events_df(spark, rows), make_catalog_df(spark))

    CompletionModel.train(
        make_plays_df(
            [event(n, user_id=n % 2, duration_ms=ms) for n, ms in enumerate(durations)]
        ),
        folder,
    )
    cold_start_df = make_plays_df(
        [
            event(n, 2, 99, duration_ms=ms, device=None)
            for n, ms in enumerate([0, 10**9])
        ]
    )
    (short_play_prob,), (long_play_prob,) = collect_tuples(
        CompletionModel.load(folder).predict(cold_start_df), "probability"
    )
    assert 0 < short_play_prob == long_play_prob < 1


def test_segments_have_low_variance_and_users_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    rows = np.array(collect_tuples(learning.segment_users(spark, data_dir)))
    features, segments = np.column_stack([np.log(rows[:, 1:4]), rows[:, 4]]), rows[
        :, 5
    ].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize("users", [0, 1, 7])
def test_saved_segmentation_assigns_identical_users_to_same_segment(
    spark, folder, users
):
    features_df = compute_user_features(
        make_events_df(spark, [event(n, user_id=n) for n in range(users)])
    )
    Segmentation.train(features_df).save(folder)
    assert (
        collect_tuples(Segmentation.load(folder).assign(features_df), "segment")
        == [(0,)] * users
    )


def test_demand_forecast_beats_previous_day_and_zero_baselines(spark, data_dir):
    forecasts_df = learning.forecast_content_demand(spark, data_dir)
    counts_sql = """
        SELECT content_id, count(*) FILTER (event_ts::DATE = '2026-01-06') AS previous,
               count(*) FILTER (event_ts::DATE = '2026-01-07') AS actual
        FROM engagement_events GROUP BY content_id HAVING min(event_ts) < '2026-01-07'
    """
    assert_same_rows(
        forecasts_df.drop("forecast_events"), run_sql(data_dir, counts_sql)
    )
    previous, actual, forecast = np.log1p(
        np.array(collect_tuples(forecasts_df))[:, 1:]
    ).T
    assert forecast.min() >= 0
    assert ((forecast - actual) ** 2).mean() <= 0.9 * min(
        ((previous - actual) ** 2).mean(), (actual**2).mean()
    )


@pytest.mark.parametrize("contents", [1, 30])
def test_future_events_do_not_leak_into_forecast(spark, contents):
    past_rows = [
        event(0, c, event_ts=at(days=-day))
        for c in range(contents)
        for day in range(1, 9, 1 + c % 3)
    ]
    future_rows = [
        event(0, c, event_ts=at(days=day)) for c in (0, 0, 0, 500) for day in (0, 1)
    ]
    without_future_df, with_future_df = (
        demand.forecast_day(make_events_df(spark, rows), date(2026, 1, 8)).drop(
            "actual_events"
        )
        for rows in (past_rows, past_rows + future_rows)
    )
    assert np.allclose(
        sorted(collect_tuples(without_future_df)),
        sorted(collect_tuples(with_future_df)),
    )


def test_forecast_training_data_includes_oldest_days(spark):
    def run_forecast(old_event_count):
        rows = [
            event(0, 1, event_ts=at(days=-day))
            for day in (1, 2, 60, *[50] * old_event_count)
        ]
        return collect_tuples(
            demand.forecast_day(make_events_df(spark, rows), date(2026, 1, 8)),
            "forecast_events",
        )

    assert run_forecast(1) != run_forecast(30)


def test_anomaly_detection_flags_bot_but_not_heavy_user(spark):
    rng = random.Random(3)

    def generate_human_events(user, event_count):
        for _ in range(event_count):
            event_type = rng.choice(["play", "play", "pause", "finish"])
            event_ts = at(minutes=rng.uniform(0, 3 * event_count))
            yield event(
                0,
                rng.randrange(1, 3 + event_count // 2),
                user,
                event_type,
                event_ts,
                rng.randrange(300_000),
            )

    rows = [
        row
        for user in range(200)
        for row in generate_human_events(user, int(rng.lognormvariate(3, 0.8)) + 1)
    ]
    rows += [
        *generate_human_events(500, 400),
        *(
            event(0, 1, 666, event_ts=at(seconds=n), duration_ms=500)
            for n in range(150)
        ),
    ]
    signals_df = compute_user_signals(
        make_events_df(spark, rows), make_catalog_df(spark)
    )
    scores_df = BehaviourBaseline.learn(signals_df).score(signals_df)
    assert scores_df.count() == 202
    assert collect_tuples(scores_df.filter("unusual"), "user_id") == [(666,)]


def test_user_with_highest_peak_rate_scores_highest_and_few_users_are_flagged(
    spark, data_dir
):
    rows = collect_tuples(
        learning.detect_unusual_users(spark, data_dir),
        "anomaly_score",
        "unusual",
        "peak_minute_events",
    )
    assert max(rows)[1:] == (True, max(row[2] for row in rows))
    assert sum(row[1] for row in rows) <= 0.02 * len(rows)
