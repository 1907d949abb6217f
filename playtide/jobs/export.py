"""Export the event history for consumers that replay it sequentially."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.runtime import materialize, get_shuffle_partitions

# Spark zero-pads part file numbers to five digits, so more files than this wouldn't sort correctly by name.
MAX_FILES = 100_000


def export_in_order(events: DataFrame, path: str) -> DataFrame:
    """Write Parquet files to a new folder so that reading them in name order yields ascending event IDs.

    `seq` is the global sequence number and `counter_after` is the running count per content ID.
    `ends_as_latest` flags the last event replayed for each content ID. Events are shuffled twice: first
    to range-partition by event ID, then to send each range and its starting offsets to a single task.
    """
    spark = events.sparkSession
    num_files = min(get_shuffle_partitions(spark), MAX_FILES)
    partitioned_events = materialize(
        events.repartitionByRange(num_files, "event_id").withColumn(
            "file", F.spark_partition_id()
        )
    )

    # Offset rows have a null event_id, so they sort first. Those with a null content_id hold the global offset.
    df = partitioned_events.withColumns(
        {"overall_step": F.lit(1), "content_step": F.lit(1)}
    )
    df = df.unionByName(
        _compute_file_offsets(partitioned_events), allowMissingColumns=True
    ).repartitionById(num_files, "file")
    running_window = Window.orderBy("event_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    content_window = running_window.partitionBy("file", "content_id")
    numbered_events = (
        df.withColumn("counter_after", F.sum("content_step").over(content_window))
        .withColumn(
            "ends_as_latest",
            F.col("counter_after") == F.max("content_total").over(content_window),
        )
        .withColumn(
            "seq", F.sum("overall_step").over(running_window.partitionBy("file"))
        )
        .filter(F.col("event_id").isNotNull())
        .sortWithinPartitions("file", "event_id")
        .select(*events.columns, "seq", "counter_after", "ends_as_latest")
    )
    numbered_events.write.option("maxRecordsPerFile", 0).parquet(path)
    return spark.read.schema(numbered_events.schema).parquet(path)


def _compute_file_offsets(partitioned_events: DataFrame) -> DataFrame:
    """For each file, count the events in preceding files, both overall and for each content ID it contains."""
    counts = partitioned_events.groupingSets(
        [("file", "content_id"), ("file",)], "file", "content_id"
    ).count()
    content_window = Window.partitionBy("content_id").orderBy("file")
    preceding_count = F.sum("count").over(
        content_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return counts.select(
        "file",
        "content_id",
        F.when(F.col("content_id").isNull(), preceding_count).alias("overall_step"),
        preceding_count.alias("content_step"),
        F.sum("count").over(Window.partitionBy("content_id")).alias("content_total"),
    )
