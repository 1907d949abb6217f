"""Bot detection based on deviation from normal viewing behaviour.

Each signal tends to be higher for bots than for people. The baseline is estimated from medians and
upper quantiles, which are robust to outliers. A user's anomaly score is the L2 norm of their
positive z-scores across all signals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions.arithmetic import sum_columns
from playtide.functions.metrics import is_play
from playtide.operators.buckets import bucket_start
from playtide.operators.enrich import with_content
from playtide.runtime import collect_scalars

SIGNALS = ("volume", "peak_rate", "pace", "repetition", "play_share", "abandonment")

# A play shorter than this fraction of the content's length counts as abandoned.
ABANDONMENT_THRESHOLD = 0.02

# Smooth each user's ratios with this many neutral pseudo-events, so that one odd event can't dominate.
PRIOR_EVENTS = 10

# The z-score of the 95th percentile of a normal distribution, and the lower bound on the estimated spread.
P95_Z_SCORE = 1.645
MIN_SPREAD = 0.05

ANOMALY_THRESHOLD = 8.0


def compute_user_signals(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per user with `event_count`, `peak_minute_events` and the columns in `SIGNALS`."""
    is_abandoned = is_play() & (
        F.col("duration_ms") < F.col("length_seconds") * (1000 * ABANDONMENT_THRESHOLD)
    )
    minute_counts = (
        with_content(events.drop("event_id", "device"), catalog)
        .groupBy("user_id", bucket_start())
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_play()).alias("plays"),
            F.count_if(is_abandoned).alias("glimpses"),
        )
    )
    activity = minute_counts.groupBy("user_id").agg(
        *sum_columns("event_count", "plays", "glimpses"),
        F.max("event_count").alias("peak_minute_events"),
        F.count("*").alias("active_minutes"),
    )
    content_counts = events.groupBy("user_id").agg(
        F.count_distinct("content_id").alias("contents")
    )
    event_count = F.col("event_count")
    return activity.join(content_counts, "user_id").select(
        "user_id",
        "event_count",
        "peak_minute_events",
        F.log(event_count).alias("volume"),
        F.log("peak_minute_events").alias("peak_rate"),
        F.log(
            (event_count + PRIOR_EVENTS) / (F.col("active_minutes") + PRIOR_EVENTS)
        ).alias("pace"),
        F.log((event_count + PRIOR_EVENTS) / (F.col("contents") + PRIOR_EVENTS)).alias(
            "repetition"
        ),
        (F.col("plays") / (event_count + PRIOR_EVENTS)).alias("play_share"),
        (F.col("glimpses") / (F.col("plays") + PRIOR_EVENTS)).alias("abandonment"),
    )


@dataclass(frozen=True)
class BehaviourBaseline:
    """The median and a robust estimate of the standard deviation of each signal."""

    centres: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def learn(cls, signals: DataFrame) -> BehaviourBaseline:
        quantile_pairs = collect_scalars(
            signals, *(F.percentile_approx(name, [0.5, 0.95]) for name in SIGNALS)
        )
        quantiles = {
            name: pair or (0.0, 0.0) for name, pair in zip(SIGNALS, quantile_pairs)
        }
        return cls(
            {name: median for name, (median, _) in quantiles.items()},
            {
                name: max((p95 - median) / P95_Z_SCORE, MIN_SPREAD)
                for name, (median, p95) in quantiles.items()
            },
        )

    def score(
        self, signals: DataFrame, threshold: float = ANOMALY_THRESHOLD
    ) -> DataFrame:
        """Return each user's `anomaly_score`, `unusual` flag and top contributing signal."""
        score = F.sqrt(sum(self._excess(name) ** 2 for name in SIGNALS))
        top_signal = F.greatest(
            *(
                F.struct(self._excess(name), F.lit(name).alias("name"))
                for name in SIGNALS
            )
        )
        return signals.select(
            "user_id",
            "event_count",
            "peak_minute_events",
            score.alias("anomaly_score"),
            (score >= threshold).alias("unusual"),
            F.when(score > 0, top_signal["name"]).alias("main_signal"),
        )

    def _excess(self, name: str) -> Column:
        return F.greatest(
            (F.col(name) - self.centres[name]) / self.spreads[name], F.lit(0.0)
        )
