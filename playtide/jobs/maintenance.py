"""Rebuild, compaction and repair jobs for the analytics table.

Each job swaps its files atomically, so an interrupted run loses no data and rows appended
concurrently by a stream are unaffected.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.clock import utc_date
from playtide.functions.metrics import engagement_seconds
from playtide.operators.changes import decode_messages, valid_inserts
from playtide.operators.dedup import deduplicate_events
from playtide.operators.enrich import FROM_LOAD, UNKNOWN_CONTENT, enrich
from playtide.operators.joins import semi_join_on_keys
from playtide.runtime import cached
from playtide.schemas import MESSAGES_SCHEMA, column_names
from playtide.storage.analytics import AnalyticsTable, as_backfilled, as_streamed
from playtide.storage.table import Part, Table

log = logging.getLogger(__name__)


def rebuild_analytics(
    analytics: AnalyticsTable, events: DataFrame, catalog: DataFrame, run_at: datetime
) -> int:
    """Overwrite the table with the full enriched source history and return the number of rows written."""
    written_count = analytics.replace(as_backfilled(enrich(events, catalog), run_at))
    log.info("Wrote %d enriched events.", written_count)
    return written_count


def compact_analytics(analytics: AnalyticsTable) -> DataFrame:
    """Compact and deduplicate the table, keeping each event's first occurrence, and return statistics per date.

    Duplicates of an event ID can have different dates, so all shards are compacted together.
    """
    parts = analytics.reserve()
    original = analytics.scan(parts)
    compacted = analytics.written_by(
        analytics.write(deduplicate_events(original), replacing=parts)
    )
    log.info("Compacted %d parts into %d.", len(parts), len(analytics.parts()))

    is_compacted = F.col("kept")
    combined = original.withColumn("kept", F.lit(False)).unionByName(
        compacted.withColumn("kept", F.lit(True))
    )
    return combined.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.count_if(~is_compacted).alias("rows_before"),
        F.count_if(is_compacted).alias("rows_after"),
        engagement_seconds(F.sum(F.when(is_compacted, F.col("duration_ms")))).alias(
            "engagement_seconds"
        ),
    )


def repair_unmatched(analytics: AnalyticsTable, catalog: DataFrame) -> int:
    """Re-enrich rows that had no catalog match when written, and return the number repaired.

    Reads only the unmatched shard, and skips the write if none of its rows match the catalog.
    """

    def reenrich(parts: list[Part]) -> DataFrame:
        return enrich(analytics.scan(parts), catalog, origin=FROM_LOAD)

    shards = [AnalyticsTable.UNMATCHED]
    if (
        repaired_count := reenrich(analytics.parts(shards))
        .filter(F.col("origin") != UNKNOWN_CONTENT)
        .count()
    ):
        unmatched_parts = analytics.reserve(shards)
        analytics.write(reenrich(unmatched_parts), replacing=unmatched_parts)
    log.info("Repaired %d rows.", repaired_count)
    return repaired_count


def recover_wrapped_inserts(
    quarantine: Table, analytics: AnalyticsTable, catalog: DataFrame
) -> DataFrame:
    """Move quarantined inserts wrapped in a schema envelope into the analytics table.

    Events whose IDs already exist in the table are skipped, and their messages stay quarantined.
    Returns the inserted rows.
    """
    parts = quarantine.reserve()
    message_key_cols = ["topic_partition", "topic_offset"]
    quarantined = quarantine.scan(parts)
    with cached(
        valid_inserts(
            decode_messages(
                quarantined.select(*column_names(MESSAGES_SCHEMA)), wrapped=True
            )
        )
    ) as inserts:
        existing_ids = semi_join_on_keys(
            analytics.event_ids(), inserts.select("event_id")
        ).distinct()
        new_events = deduplicate_events(inserts).join(
            existing_ids, "event_id", "left_anti"
        )
        receipt = analytics.write(as_streamed(enrich(new_events, catalog)))
        if not inserts.isEmpty():
            recovered_keys = semi_join_on_keys(
                analytics.read().select("event_id", *message_key_cols),
                inserts.select("event_id", *message_key_cols),
            )
            quarantine.write(
                quarantined.join(recovered_keys, message_key_cols, "left_anti"),
                replacing=parts,
            )
    log.info("Recovered %d events.", receipt.rows)
    return analytics.written_by(receipt)
