"""Predict at the start of a play whether it will be completed.

Uses logistic regression on the device, the hour, the content's type and length, and the historical
completion rates of the user and the content.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.functions.clock import HOUR, period_index
from playtide.operators.enrich import filter_measurable_plays
from playtide.operators.joins import lookup_join
from playtide.runtime import materialize_with_metric

# A play is complete when it lasts at least this many milliseconds per second of content.
COMPLETE_MS_PER_SECOND = 900

# Smooth each historical completion rate with this many pseudo-plays at the overall rate.
PRIOR_PLAYS = 8

# Probabilities are clipped to [epsilon, 1 - epsilon].
PROBABILITY_EPSILON = 1e-4

_TARGET_ENCODED_COLUMNS = ("user_id", "content_id")
_FEATURES = [
    "device",
    "content_type",
    "hour",
    "log_length",
    "user_id_odds",
    "content_id_odds",
]


class LossReport(NamedTuple):
    """Mean log loss of the model and of a baseline that always predicts the training completion rate."""

    plays: int
    log_loss: float | None
    baseline_log_loss: float | None


def label_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    threshold_ms = F.col("length_seconds").cast("bigint") * COMPLETE_MS_PER_SECOND
    return filter_measurable_plays(events, catalog).withColumn(
        "completed", F.col("duration_ms") >= threshold_ms
    )


@dataclass(frozen=True)
class CompletionModel:
    """A play completion classifier. If all training labels are equal, `regression` is None and it always predicts `share`."""

    share: float
    records: dict[str, DataFrame]
    regression: LogisticRegressionModel | None

    @classmethod
    def train(cls, plays: DataFrame, folder: Folder) -> CompletionModel:
        """Train on labelled plays and save the model to a new folder."""
        plays, (total, completed) = materialize_with_metric(
            plays, F.array(F.count("*"), F.count_if("completed"))
        )
        for key in _TARGET_ENCODED_COLUMNS:
            completion_stats = plays.groupBy(key).agg(
                F.count("*").alias("plays"),
                F.count_if("completed").alias("completions"),
            )
            completion_stats.write.parquet((folder / key).path)
        base_rate = (
            min(max(completed / total, PROBABILITY_EPSILON), 1 - PROBABILITY_EPSILON)
            if total
            else 0.5
        )
        folder.create_text("overall.json", json.dumps({"share": base_rate}))

        if 0 < completed < total:
            examples = (
                cls.load(folder)
                ._with_features(plays, own_outcome_known=True)
                .withColumn("label", _completion_label())
            )
            LogisticRegression(maxIter=20, regParam=1e-3, tol=1e-4).fit(examples).save(
                (folder / "regression").path
            )
        return cls.load(folder)

    @classmethod
    def load(cls, folder: Folder) -> CompletionModel:
        reader = folder.spark.read
        stats_by_key = {
            key: reader.schema(
                f"{key} bigint, plays bigint, completions bigint"
            ).parquet((folder / key).path)
            for key in _TARGET_ENCODED_COLUMNS
        }
        regression_folder = folder / "regression"
        regression = (
            LogisticRegressionModel.load(regression_folder.path)
            if regression_folder.exists()
            else None
        )
        return cls(
            json.loads(folder.read_text("overall.json"))["share"],
            stats_by_key,
            regression,
        )

    def predict(self, plays: DataFrame) -> DataFrame:
        """Add a `probability` column. A prediction depends on neither the play's duration nor the other input rows."""
        if self.regression is None:
            return plays.withColumn("probability", F.lit(self.share))
        scored = self.regression.transform(
            self._with_features(plays, own_outcome_known=False)
        )
        probability = F.least(
            F.greatest(vector_to_array("probability")[1], F.lit(PROBABILITY_EPSILON)),
            F.lit(1 - PROBABILITY_EPSILON),
        )
        return scored.select(*plays.columns, probability.alias("probability"))

    def evaluate(self, predictions: DataFrame) -> LossReport:
        def log_loss(probability: Column) -> Column:
            return F.avg(
                -F.log(
                    F.when(F.col("completed"), probability).otherwise(1 - probability)
                )
            )

        return LossReport(
            *predictions.agg(
                F.count("*"),
                log_loss(F.col("probability")),
                log_loss(F.lit(self.share)),
            ).first()
        )

    def _with_features(self, plays: DataFrame, own_outcome_known: bool) -> DataFrame:
        for key, completion_stats in self.records.items():
            play_count, completions = (
                F.coalesce(name, F.lit(0)) for name in ("plays", "completions")
            )
            if own_outcome_known:
                # Leave-one-out target encoding: exclude the play's own outcome, which is unknown at inference time.
                play_count = play_count - 1
                completions = completions - _completion_label()
            rate = (completions + PRIOR_PLAYS * self.share) / (play_count + PRIOR_PLAYS)
            log_odds = F.log(rate / (1 - rate)).alias(f"{key}_odds")
            plays = lookup_join(plays, completion_stats, key).select(
                *plays.columns, log_odds
            )
        features = plays.withColumns(
            {
                "hour": F.pmod(period_index("event_ts", HOUR), F.lit(24)).cast(
                    "string"
                ),
                "log_length": F.log("length_seconds"),
            }
        )
        return FeatureHasher(
            inputCols=_FEATURES, outputCol="features", numFeatures=1024
        ).transform(features)


def _completion_label() -> Column:
    return F.col("completed").cast("double")
