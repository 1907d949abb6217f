"""Event enrichment with content attributes and engagement metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.metrics import engagement_pct, engagement_seconds, is_play
from playtide.operators.catalog import select_catalog_columns, find_new_titles
from playtide.operators.joins import lookup_join

# Values of `origin`, the source of an event's content attributes.
FROM_CATALOG = "catalog"
FROM_LOAD = "load"
UNKNOWN_CONTENT = "none"


def with_content(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add or refresh `content_type` and `length_seconds`. Both are null for content missing from the catalog."""
    df = df.drop("content_type", "length_seconds")
    joined = lookup_join(
        df, select_catalog_columns(catalog), "content_id", count_rows=True
    )
    return joined.select(*df.columns, "content_type", "length_seconds")


def with_metrics(events: DataFrame) -> DataFrame:
    seconds = engagement_seconds(F.col("duration_ms"))
    return events.withColumns(
        {"engagement_seconds": seconds, "engagement_pct": engagement_pct()}
    )


def enrich(
    events: DataFrame, catalog: DataFrame, origin: str = FROM_CATALOG
) -> DataFrame:
    """Add content attributes, engagement metrics and `origin` to batch or streaming events, keeping all rows."""
    is_matched = F.col("content_type").isNotNull()
    enriched = with_metrics(with_content(events, catalog))
    return enriched.withColumn(
        "origin", F.when(is_matched, origin).otherwise(UNKNOWN_CONTENT)
    )


def enrich_as_of_arrival(
    events: DataFrame, catalog: DataFrame, loads: DataFrame
) -> DataFrame:
    """Enrich each event using a point-in-time lookup as of its arrival.

    Catalog entries always apply. A loaded title is effective from its `loaded_at`, so the result is the
    same whether a batch runs on time or days later.
    """
    catalog_titles = select_catalog_columns(catalog).withColumn(
        "origin", F.lit(FROM_CATALOG)
    )
    new_titles = find_new_titles(catalog, loads).withColumn("origin", F.lit(FROM_LOAD))
    joined = lookup_join(
        events,
        catalog_titles.unionByName(new_titles, allowMissingColumns=True),
        "content_id",
        count_rows=True,
    )
    is_effective = (F.col("origin") == FROM_CATALOG) | (
        F.col("loaded_at") <= F.col("arrived_at")
    )
    return with_metrics(
        joined.select(
            *events.columns,
            F.when(is_effective, F.col("content_type")).alias("content_type"),
            F.when(is_effective, F.col("length_seconds")).alias("length_seconds"),
            F.when(is_effective, F.col("origin"))
            .otherwise(UNKNOWN_CONTENT)
            .alias("origin"),
        )
    )


def filter_measurable_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return play events with a non-negative duration and a known, positive content length."""
    plays = events.filter(is_play() & (F.col("duration_ms") >= 0))
    return with_content(plays, catalog).filter(F.col("length_seconds") > 0)
