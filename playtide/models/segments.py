"""Cluster users into behavioural segments with k-means."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.functions.clock import utc_date
from playtide.functions.metrics import is_finish
from playtide.runtime import collect_scalars


def compute_user_features(events: DataFrame) -> DataFrame:
    """Return each user's event count, distinct content count, active days and share of finish events."""
    return events.groupBy("user_id").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("content_id").alias("contents"),
        F.count_distinct(utc_date("event_ts")).alias("active_days"),
        (F.count_if(is_finish()) / F.count("*")).alias("finish_share"),
    )


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for the four features, and the centroids ordered from least to most active segment."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def train(cls, user_features: DataFrame, segment_count: int = 5) -> Segmentation:
        feature_cols = _feature_columns()
        means, deviations = collect_scalars(
            user_features,
            F.array(*map(F.avg, feature_cols)),
            F.array(*map(F.stddev_pop, feature_cols)),
        )
        if not any(map(_has_variance, deviations)):
            zeros = [0.0] * len(feature_cols)
            return cls(zeros, zeros, [zeros])
        vectors = user_features.select(
            array_to_vector(F.array(*_standardize_features(means, deviations))).alias(
                "features"
            )
        )
        model = KMeans(k=segment_count, seed=0, maxIter=30, tol=0.01).fit(vectors)
        return cls(
            means,
            deviations,
            sorted(centroid.tolist() for centroid in model.clusterCenters()),
        )

    @classmethod
    def load(cls, folder: Folder) -> Segmentation:
        return cls(**json.loads(folder.read_text("segmentation.json")))

    def save(self, folder: Folder) -> None:
        if not folder.create_text("segmentation.json", json.dumps(asdict(self))):
            raise FileExistsError(f"{folder.path} already holds a segmentation.")

    def assign(self, user_features: DataFrame) -> DataFrame:
        """Add a `segment` column with the index of the nearest centroid."""
        scaled_features = _standardize_features(self.means, self.deviations)
        distances = [
            F.struct(
                sum((x - c) ** 2 for x, c in zip(scaled_features, centroid)).alias(
                    "distance"
                ),
                F.lit(index).alias("number"),
            )
            for index, centroid in enumerate(self.centres)
        ]
        return user_features.withColumn(
            "segment", F.array_min(F.array(*distances))["number"]
        )


def _feature_columns() -> list[Column]:
    return [
        F.log("event_count"),
        F.log("contents"),
        F.log("active_days"),
        F.col("finish_share"),
    ]


def _standardize_features(means: list[float], deviations: list[float]) -> list[Column]:
    return [
        (feature - mean) / deviation if _has_variance(deviation) else F.lit(0.0)
        for feature, mean, deviation in zip(_feature_columns(), means, deviations)
    ]


def _has_variance(deviation: float | None) -> bool:
    return deviation is not None and deviation > 1e-12
