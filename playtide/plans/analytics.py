"""Plans that build, read, export and maintain the analytics table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.functions.clock import utc_text
from playtide.functions.payloads import bucket_key, event_payload, latest_key
from playtide.jobs.export import export_in_order
from playtide.jobs.maintenance import (
    compact_analytics,
    rebuild_analytics,
    recover_wrapped_inserts,
    repair_unmatched,
)
from playtide.operators.catalog import get_earliest_valid_lines
from playtide.operators.enrich import FROM_CATALOG, FROM_LOAD, enrich
from playtide.operators.ranking import get_latest_events
from playtide.plans import EXPORTED_AT
from playtide.runtime import cached, materialize, create_work_folder
from playtide.schemas import ENRICHED_COLUMNS
from playtide.sources.dataset import Dataset
from playtide.storage.table import Batch
from playtide.storage.warehouse import Warehouse
from playtide.streaming.ingest import Ingest


def enrich_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytics table from the full source table and read it back."""
    dataset = Dataset(spark, data_dir)
    analytics = Warehouse(create_work_folder(spark, "history")).analytics
    rebuild_analytics(analytics, dataset.events(), dataset.catalog(), EXPORTED_AT)
    return analytics.events()


def recent_enriched_events(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Enrich and return the events with the highest ids, as a quick check that data is arriving."""
    dataset = Dataset(spark, data_dir)
    return enrich(get_latest_events(dataset.events(), limit), dataset.catalog()).select(
        "place", *ENRICHED_COLUMNS
    )


def event_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's JSON payload as sent to the store and the receiver, along with its store keys."""
    dataset = Dataset(spark, data_dir)
    return enrich(dataset.events(), dataset.catalog()).select(
        "event_id",
        event_payload().alias("payload"),
        utc_text("event_ts").alias("event_ts_text"),
        sum(F.col(name).isNull().cast("int") for name in ENRICHED_COLUMNS).alias(
            "null_members"
        ),
        latest_key().alias("latest_key"),
        bucket_key("event_ts").alias("bucket_key"),
    )


def ordered_replay_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history to files in id order and return each event's replay sequence number."""
    exported = export_in_order(
        Dataset(spark, data_dir).events(), create_work_folder(spark, "export").path
    )
    return exported.select(
        "event_id", "content_id", "seq", "counter_after", "ends_as_latest"
    )


def reenrich_after_content_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table, re-enrich it from the content loads, and return the previously unmatched rows."""
    dataset = Dataset(spark, data_dir)
    analytics = Warehouse(create_work_folder(spark, "repair")).analytics
    rebuild_analytics(analytics, dataset.events(), dataset.catalog(), EXPORTED_AT)
    repair_unmatched(analytics, get_earliest_valid_lines(dataset.content_loads()))
    origin = F.col("origin")
    return (
        analytics.read()
        .filter(origin != FROM_CATALOG)
        .select(
            "event_id",
            "content_id",
            (origin == FROM_LOAD).alias("repaired"),
            "content_type",
            "length_seconds",
            "engagement_seconds",
            "engagement_pct",
        )
    )


def compact_analytics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in batches, compact the table, and compare each date partition before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "compaction"))
    job = Ingest(dataset.catalog, warehouse.analytics, warehouse.quarantine)
    job.replay(dataset.messages(), "arrived_at", warehouse.folder)
    report = materialize(compact_analytics(warehouse.analytics))
    warehouse.analytics.free_replaced_files(grace_seconds=0)
    return report


def replay_wrapped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic as one batch, then recover the wrapped inserts from the quarantine table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(create_work_folder(spark, "recovery"))
    with cached(dataset.decoded_messages()) as decoded:
        Ingest(dataset.catalog, warehouse.analytics, warehouse.quarantine).process(
            decoded, Batch("archive", 0)
        )
    recovered = recover_wrapped_inserts(
        warehouse.quarantine, warehouse.analytics, dataset.catalog()
    )
    return recovered.select(*ENRICHED_COLUMNS, "topic_partition", "topic_offset")
