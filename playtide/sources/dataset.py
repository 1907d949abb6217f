"""Readers for Parquet exports of the content service's tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playtide import schemas
from playtide.operators.changes import decode_messages, valid_inserts
from playtide.operators.dedup import deduplicate_events
from playtide.runtime import repartition_if_small


def as_events(source_df: DataFrame) -> DataFrame:
    """Map source table rows to the streamed event schema, dropping the raw payload."""
    return source_df.withColumnRenamed("id", "event_id").select(*schemas.EVENT_COLUMNS)


@dataclass(frozen=True)
class Dataset:
    """Reads each table from `<folder>/<name>.parquet`, which can be a single file or a directory."""

    spark: SparkSession
    folder: str

    def source_rows(self) -> DataFrame:
        return self._read("engagement_events", schemas.SOURCE_EVENTS_SCHEMA)

    def events(self) -> DataFrame:
        return as_events(self.source_rows())

    def messages(self) -> DataFrame:
        return self._read("change_messages", schemas.MESSAGES_SCHEMA)

    def decoded_messages(self) -> DataFrame:
        return decode_messages(repartition_if_small(self.messages()))

    def streamed_events(
        self, values: tuple[str, ...] = schemas.EVENT_VALUE_COLUMNS
    ) -> DataFrame:
        """Return the first occurrence of each valid insert in the topic, with the value columns in `values`."""
        return deduplicate_events(valid_inserts(self.decoded_messages(), values))

    def catalog(self) -> DataFrame:
        return self._read("content_catalog", schemas.CATALOG_SCHEMA)

    def content_loads(self) -> DataFrame:
        return self._read("content_loads", schemas.CONTENT_LOADS_SCHEMA)

    def seen_markers(self) -> DataFrame:
        return self._read("seen_markers", schemas.SEEN_MARKERS_SCHEMA)

    def delivery_attempts(self) -> DataFrame:
        return self._read("delivery_attempts", schemas.DELIVERY_ATTEMPTS_SCHEMA)

    def carried_counters(self) -> DataFrame:
        return self._read("content_counters", schemas.CARRIED_COUNTERS_SCHEMA)

    def board_scores(self) -> DataFrame:
        return self._read("board_scores", schemas.LEADERBOARD_SCORES_SCHEMA)

    def latest_lookups(self) -> DataFrame:
        return self._read("latest_lookups", schemas.LATEST_LOOKUPS_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
