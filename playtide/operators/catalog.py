"""The content dimension and the rules for validating and inserting loaded lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_catalog_columns(content: DataFrame) -> DataFrame:
    """Select the three columns required for enrichment, cast to the expected types."""
    return content.select(
        F.col("content_id").cast("bigint").alias("content_id"),
        F.col("content_type").alias("content_type"),
        F.col("length_seconds").cast("int").alias("length_seconds"),
    )


def rejected_lines(loads: DataFrame) -> DataFrame:
    """Return the distinct lines that fail validation, with their rejection reason."""
    return (
        loads.withColumn("reason", _rejection_reason())
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def get_earliest_valid_lines(loads: DataFrame) -> DataFrame:
    """Return the earliest valid line for each content ID, breaking ties by lowest `line_id`."""
    line = F.struct("loaded_at", "line_id", "content_type", "length_seconds")
    return (
        loads.filter(_rejection_reason().isNull())
        .groupBy("content_id")
        .agg(F.min(line).alias("line"))
        .select(
            "content_id", "line.content_type", "line.length_seconds", "line.loaded_at"
        )
    )


def find_new_titles(catalog: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the earliest valid line for each content ID not in the catalog. Existing titles are never updated."""
    return get_earliest_valid_lines(loads).join(catalog, "content_id", "left_anti")


def _rejection_reason() -> Column:
    return F.when(F.col("content_id").isNull(), "no_content_id").when(
        F.col("content_type").isNull(), "no_content_type"
    )
