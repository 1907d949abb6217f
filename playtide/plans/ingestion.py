"""Ingestion pipelines for events and titles: change capture, decoding, quarantine and loading."""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.functions.arithmetic import sum_columns
from playtide.functions.clock import timestamp_literal
from playtide.jobs.catalog_load import create_catalog, load_titles
from playtide.operators.changes import (
    ALL_OPS,
    encode_inserts,
    rejected_messages,
    valid_changes,
    valid_inserts,
)
from playtide.operators.dedup import summarize_duplicates
from playtide.plans import EXPORTED_AT
from playtide.runtime import repartition_if_small, create_work_folder
from playtide.schemas import CONTENT_LOADS_SCHEMA
from playtide.sources.dataset import Dataset
from playtide.sources.replay import compute_split_points, publish_slices
from playtide.sources.topics import LATEST, FolderTopic
from playtide.storage.table import Table
from playtide.storage.warehouse import Warehouse
from playtide.streaming.ingest import CONSUMPTION_LOG_SCHEMA, Ingest


def ingest_changes_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job from the topic's earliest offset and return the events in the analytics table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "ingest"))
    job = Ingest(dataset.catalog, warehouse.analytics, warehouse.quarantine)
    job.replay(dataset.messages(), "arrived_at", warehouse.folder)
    return warehouse.analytics.events()


def ingest_from_latest_and_resume(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = datetime(2026, 1, 4, tzinfo=UTC),
    stopped_at: datetime = datetime(2026, 1, 7, tzinfo=UTC),
    starting_offsets: str = LATEST,
) -> DataFrame:
    """Start, stop and resume a new consumer on a growing topic, and return offsets and counts per partition."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "resume"))
    consumption_log = Table(warehouse.folder / "consumption", CONSUMPTION_LOG_SCHEMA)
    job = Ingest(
        dataset.catalog,
        warehouse.analytics,
        warehouse.quarantine,
        consumption=consumption_log,
    )
    with warehouse.folder.new_child("topic") as topic_folder:
        topic = FolderTopic(topic_folder)
        checkpoint_folder = warehouse.folder / "progress"
        message_slices = publish_slices(
            dataset.messages(), "arrived_at", [started_at, stopped_at], topic
        )
        next(message_slices)
        with job.running(topic, checkpoint_folder, starting_offsets):
            next(message_slices)
        for _ in message_slices:
            job.drain(topic, checkpoint_folder, starting_offsets)

    is_before_stop = F.col("last_arrived_at") < timestamp_literal(stopped_at)
    message_count = F.col("messages")
    return (
        consumption_log.read()
        .groupBy("topic_partition")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum(F.when(is_before_stop, message_count).otherwise(0)).alias(
                "messages_before_stop"
            ),
            F.sum(F.when(is_before_stop, 0).otherwise(message_count)).alias(
                "messages_after_restart"
            ),
            *sum_columns("rows_written"),
        )
    )


def stream_enrich_with_new_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events in a single streaming query while new messages and catalog titles arrive."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "growing-catalog"))
    with warehouse.folder.new_child("inputs") as inputs:
        topic = FolderTopic(inputs / "topic")
        loads_topic = FolderTopic(inputs / "loads", CONTENT_LOADS_SCHEMA)
        job = Ingest(
            dataset.catalog,
            warehouse.analytics,
            warehouse.quarantine,
            loads=loads_topic.read,
        )
        split_points = compute_split_points(dataset.messages(), "arrived_at")
        load_slices = publish_slices(
            dataset.content_loads(), "loaded_at", split_points, loads_topic
        )
        message_slices = publish_slices(
            dataset.messages(), "arrived_at", split_points, topic
        )
        with job.running(topic, warehouse.folder / "progress") as query:
            for _ in zip(load_slices, message_slices, strict=True):
                query.processAllAvailable()
    return warehouse.analytics.read().select(
        "topic_partition",
        "topic_offset",
        "event_id",
        "content_id",
        "origin",
        "content_type",
        "length_seconds",
        "engagement_seconds",
        "engagement_pct",
    )


def capture_table_as_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each source row to a topic folder as a CDC insert and return the published messages."""
    topic = FolderTopic(create_work_folder(spark, "captured"))
    topic.publish(
        encode_inserts(
            repartition_if_small(Dataset(spark, data_dir).source_rows()), EXPORTED_AT
        )
    )
    value_json = F.col("msg_value").cast("string")
    return topic.read().select(
        F.col("topic_offset").alias("event_id"),
        F.col("msg_key").cast("string").alias("msg_key"),
        value_json.alias("msg_value"),
        F.get_json_object(value_json, "$.after.event_ts").alias("event_ts_text"),
    )


def content_load_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new titles from the content loads into a stored copy of the catalog and return the result."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "catalog"))
    create_catalog(warehouse.catalog, dataset.catalog())
    load_titles(warehouse.catalog, warehouse.rejected_lines, dataset.content_loads())
    return warehouse.catalog.read()


def decode_change_log(
    spark: SparkSession, data_dir: str, ops: Collection[str] = ALL_OPS
) -> DataFrame:
    """Decode the topic into a typed change log, keeping valid records with an operation in `ops`."""
    return valid_changes(Dataset(spark, data_dir).decoded_messages(), ops)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their raw bytes and return the rejection reason for each."""
    quarantine = Warehouse(create_work_folder(spark, "quarantine")).quarantine
    quarantine.append(rejected_messages(Dataset(spark, data_dir).decoded_messages()))
    value_bytes = F.length("msg_value").cast("bigint").alias("value_bytes")
    return quarantine.read().select(
        "topic_partition", "topic_offset", "reason", "field_name", value_bytes
    )


def dedup_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate inserts by event ID, returning the first arrival with an occurrence count and conflict flag."""
    return summarize_duplicates(
        valid_inserts(Dataset(spark, data_dir).decoded_messages())
    )
