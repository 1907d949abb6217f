"""ML pipelines that train models on data before a cutoff and evaluate them on later data."""

import json
import logging
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.functions.clock import timestamp_literal
from playtide.models import demand
from playtide.models.anomalies import BehaviourBaseline, compute_user_signals
from playtide.models.completion import CompletionModel, label_plays
from playtide.models.recommender import Recommender
from playtide.models.segments import Segmentation, compute_user_features
from playtide.runtime import materialize, create_work_folder
from playtide.sources.dataset import Dataset
from playtide.storage.table import Table

log = logging.getLogger(__name__)

TRAINED_UNTIL = datetime(2026, 1, 8, tzinfo=UTC)


def recommend_content(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Save ten unseen recommendations per user and log their hit rate against a popularity baseline."""
    events = Dataset(spark, data_dir).events()
    folder = create_work_folder(spark, "recommender")
    is_train = F.col("event_ts") < timestamp_literal(train_cutoff)
    model = Recommender.train(events.filter(is_train))
    output_table = Table(
        folder / "recommendations",
        "user_id bigint, place int, content_id bigint, score double",
    )
    output_table.replace(model.recommend())
    _log_evaluation(
        folder, model.evaluate(output_table.read(), events.filter(~is_train))
    )
    return output_table.read()


def predict_play_completion(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Train and save a play completion model, then score the plays at or after the cutoff."""
    dataset = Dataset(spark, data_dir)
    folder = create_work_folder(spark, "completion")
    plays = label_plays(dataset.events(), dataset.catalog())
    is_train = F.col("event_ts") < timestamp_literal(train_cutoff)
    model = CompletionModel.train(plays.filter(is_train), folder / "model")
    predictions = materialize(
        model.predict(plays.filter(~is_train)).select(
            "event_id", "completed", "probability"
        )
    )
    _log_evaluation(folder, model.evaluate(predictions))
    return predictions


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments and save the scaling parameters and centroids."""
    features = materialize(compute_user_features(Dataset(spark, data_dir).events()))
    segmentation = Segmentation.train(features)
    segmentation.save(create_work_folder(spark, "segments"))
    return segmentation.assign(features)


def forecast_content_demand(
    spark: SparkSession, data_dir: str, forecast_date: date = date(2026, 1, 7)
) -> DataFrame:
    """Forecast one day's event count per content item and log the error against two naive baselines."""
    forecasts = demand.forecast_day(Dataset(spark, data_dir).events(), forecast_date)
    _log_evaluation(create_work_folder(spark, "demand"), demand.evaluate(forecasts))
    return forecasts


def detect_unusual_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each user's viewing behaviour to detect bots that inflate rankings."""
    dataset = Dataset(spark, data_dir)
    signals = materialize(compute_user_signals(dataset.events(), dataset.catalog()))
    return BehaviourBaseline.learn(signals).score(signals)


def _log_evaluation(folder: Folder, metrics: NamedTuple) -> None:
    folder.create_text("evaluation.json", json.dumps(metrics._asdict()))
    log.info("%s, stored in %s", metrics, folder.path)
