"""Delete selected users' events from the analytics table and the serving views."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.operators.dedup import accepted_copies
from playtide.operators.joins import lookup_join
from playtide.runtime import (
    materialize,
    materialize_with_metric,
    empty_dataframe,
    run_concurrently,
    transient_stages,
)
from playtide.settings import SEEN_TTL
from playtide.storage.table import Batch
from playtide.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_WRITER = "purge"


def purge_users(warehouse: Warehouse, users: DataFrame) -> int:
    """Delete all events for each `user_id` in `users`, and return the number of rows deleted.

    The request is persisted first and applied idempotently to each table, so the next run completes an
    interrupted purge before starting its own. Pause the streams while purging. The key-value store
    never accepts lower values, so clear it and republish afterwards.
    """
    requests = warehouse.purge_requests
    deleted_count = _apply_purge(warehouse, warehouse.analytics.next_batch(_WRITER))
    requests.append(
        users.select("user_id").dropna().distinct(),
        batch := requests.next_batch(_WRITER),
    )
    deleted_count += _apply_purge(warehouse, batch)
    log.info("Purged %d rows.", deleted_count)
    return deleted_count


def _apply_purge(warehouse: Warehouse, batch: Batch) -> int:
    analytics = warehouse.analytics
    views = warehouse.views
    if not (request_receipt := warehouse.purge_requests.snapshot().receipt(batch)):
        return 0
    parts = analytics.reserve()
    spark = analytics.spark
    users = warehouse.purge_requests.written_by(request_receipt).withColumn(
        "purged", F.lit(True)
    )
    flagged_events = lookup_join(analytics.scan(parts), users, "user_id")
    retained_events = flagged_events.filter(F.col("purged").isNull()).drop("purged")
    with transient_stages():
        events_to_delete, deleted_count = materialize_with_metric(
            flagged_events.filter("purged").drop("purged"), F.count("*")
        )
        if not deleted_count:
            return analytics.append(empty_dataframe(spark, analytics.schema), batch)
        # The table also contains duplicates that the deduplication ledger excluded from the counts.
        events_to_retract = materialize(
            accepted_copies(
                events_to_delete, warehouse.ledger.markers().limit(0), SEEN_TTL
            )
        )
        run_concurrently(
            spark,
            lambda: views.take_back_contents(events_to_retract, retained_events, batch),
            lambda: views.take_back_buckets(events_to_retract, batch),
        )
    # Rewrite the analytics table last, since it is the source of the rows to retract.
    analytics.write(retained_events, batch, replacing=parts)
    return deleted_count
