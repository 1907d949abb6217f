"""Forecast the next day's event count for each content item.

A day's log count is predicted as the log of the previous week's daily rate plus a correction. A single
ridge regression learns that correction, using every earlier day of every item as a training example.
The fewer examples there are, the more regularization shrinks the correction towards zero.
"""

from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.functions.clock import utc_date
from playtide.runtime import materialize, collect_scalars

LOOKBACK_DAYS = (1, 3, 7, 28)
FEATURES = [
    f"{kind}_{days}" for kind in ("log_rate", "mean_log") for days in LOOKBACK_DAYS
]

# Sample weights decay exponentially with age, with this half-life.
HALF_LIFE_DAYS = 7
RIDGE_PENALTY = 5.0


class ErrorReport(NamedTuple):
    """Mean squared error of ln(1 + events) for the forecast and for the previous-day and zero baselines."""

    contents: int
    error: float | None
    previous_day_error: float | None
    zero_error: float | None


def forecast_day(events: DataFrame, day: date) -> DataFrame:
    """Forecast a UTC day's event count for every content item seen before it, using only earlier events.

    `actual_events` counts any input events on that day, for evaluating the forecast later.
    """
    days_ago = F.datediff(F.lit(day), utc_date("event_ts"))
    daily_features = materialize(
        _build_daily_features(
            events.filter(days_ago >= 0)
            .groupBy("content_id", days_ago.alias("days_ago"))
            .count()
        )
    )
    is_training_row = F.col("days_ago") > 0
    baseline = F.col("log_rate_7")
    feature_cols = [F.lit(1.0), *map(F.col, FEATURES)]
    sample_weight = F.pow(0.5, F.col("days_ago") / HALF_LIFE_DAYS)
    coefficients = _fit_ridge(
        daily_features.filter(is_training_row),
        feature_cols,
        F.log1p("actual_events") - baseline,
        sample_weight,
    )
    log_forecast = baseline + sum(
        feature * coefficient
        for feature, coefficient in zip(feature_cols, coefficients)
    )
    forecast = F.expm1(F.greatest(log_forecast, F.lit(0.0))).alias("forecast_events")
    return daily_features.filter(~is_training_row).select(
        "content_id", "previous_day_events", "actual_events", forecast
    )


def evaluate(forecasts: DataFrame) -> ErrorReport:
    def mean_squared_log_error(forecast: Column) -> Column:
        return F.avg((F.log1p(forecast) - F.log1p("actual_events")) ** 2)

    forecast_cols = F.col("forecast_events"), F.col("previous_day_events"), F.lit(0)
    return ErrorReport(
        *forecasts.agg(
            F.count("*"), *map(mean_squared_log_error, forecast_cols)
        ).first()
    )


def _build_daily_features(daily_counts: DataFrame) -> DataFrame:
    """Return a row per content item and day after its first, with that day's count and trailing-window features."""
    counts = daily_counts.groupBy("content_id").agg(
        F.max("days_ago").alias("age"),
        F.map_from_entries(F.collect_list(F.struct("days_ago", "count"))).alias(
            "counts"
        ),
    )
    date_spine = counts.select(
        "*", F.explode(F.sequence(F.lit(0), "age")).alias("days_ago")
    )
    event_count = F.col("actual_events")
    window = Window.partitionBy("content_id").orderBy(F.desc("days_ago"))

    def trailing_mean(value: Column, days: int) -> Column:
        """Average over the preceding `days` days, or only those since the item's first event if it is newer."""
        return F.avg(value).over(window.rowsBetween(-days, -1))

    return (
        date_spine.withColumn(
            "actual_events",
            F.coalesce(F.try_element_at("counts", "days_ago"), F.lit(0)),
        )
        .select(
            "content_id",
            "days_ago",
            event_count,
            F.lag(event_count).over(window).alias("previous_day_events"),
            *(
                F.log1p(trailing_mean(event_count, days)).alias(f"log_rate_{days}")
                for days in LOOKBACK_DAYS
            ),
            *(
                trailing_mean(F.log1p(event_count), days).alias(f"mean_log_{days}")
                for days in LOOKBACK_DAYS
            ),
        )
        .filter(F.col("previous_day_events").isNotNull())
    )


def _fit_ridge(
    examples: DataFrame,
    feature_cols: list[Column],
    target: Column,
    sample_weight: Column,
) -> list[float]:
    """Fit a weighted ridge regression. Spark aggregates the normal equations, whose size depends only on the feature count."""
    rows = (
        F.array(
            *(F.sum(sample_weight * left * right) for right in (*feature_cols, target))
        )
        for left in feature_cols
    )
    equations = np.nan_to_num(np.array(collect_scalars(examples, *rows), dtype=float))
    return np.linalg.solve(
        equations[:, :-1] + RIDGE_PENALTY * np.eye(len(feature_cols)), equations[:, -1]
    ).tolist()
