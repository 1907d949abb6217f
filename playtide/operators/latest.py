"""Point-in-time lookups of the latest event per content ID in the serving store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.clock import shifted
from playtide.operators.enrich import enrich
from playtide.operators.sequences import LagNonNull, add_running_aggregates
from playtide.runtime import materialize
from playtide.schemas import ARRIVAL_ORDER
from playtide.settings import LATEST_TTL


def answer_lookups(
    requests: DataFrame, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Match each request to the latest event for its content ID that had arrived by `requested_at`.

    The outcome is "hit", "expired" if that event was at least an hour old, or "absent". This as-of join
    unions writes and requests into one timeline per content ID, so each request matches at most one event.
    """
    writes = events.select(
        "content_id",
        *ARRIVAL_ORDER,
        F.lit(0).alias("is_request"),
        F.struct("event_id", "event_ts", "duration_ms", "arrived_at").alias("written"),
    )
    reads = requests.filter(F.col("content_id").isNotNull()).select(
        "content_id",
        F.col("requested_at").alias("arrived_at"),
        F.lit(0).alias("topic_partition"),
        F.col("request_id").alias("topic_offset"),
        F.lit(1).alias("is_request"),
        "request_id",
    )
    timeline = add_running_aggregates(
        materialize(writes).unionByName(reads, allowMissingColumns=True),
        ["content_id"],
        ["arrived_at", "is_request", "topic_partition", "topic_offset"],
        stored=LagNonNull(F.col("written")),
    )
    is_unexpired = F.col("arrived_at") < shifted("stored.arrived_at", LATEST_TTL)
    results = timeline.filter(F.col("is_request") == 1).select(
        "request_id",
        "content_id",
        F.when(F.col("stored").isNull(), "absent")
        .when(is_unexpired, "hit")
        .otherwise("expired")
        .alias("outcome"),
        *(
            F.when(is_unexpired, F.col("stored")[name]).alias(name)
            for name in ("event_id", "event_ts", "duration_ms")
        ),
    )
    enriched_results = enrich(results, catalog).select(
        "request_id",
        "content_id",
        "outcome",
        "event_id",
        "event_ts",
        F.when(F.col("outcome") == "hit", F.col("content_type")).alias("content_type"),
        "engagement_pct",
    )
    null_key_results = requests.filter(F.col("content_id").isNull()).select(
        "request_id", F.lit("absent").alias("outcome")
    )
    return enriched_results.unionByName(null_key_results, allowMissingColumns=True)
