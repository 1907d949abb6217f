"""A distributed Bloom filter of event IDs, stored as a table so it can scale beyond one machine."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.folders import Folder

# Allocating 16 bits per ID, with all of an ID's bits in one word, gives a false positive rate of about 0.5%.
IDS_PER_WORD = 4
BITS_PER_ID = 6


@dataclass(frozen=True)
class IdBloomFilter:
    """Blocked Bloom filter stored as rows of 64-bit words. Each ID maps to one word, so a probe is one equi-join."""

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, ids: DataFrame, folder: Folder) -> IdBloomFilter:
        """Build a filter from `event_id` values, which may contain duplicates, and write it to a new folder."""
        word_count = ids.count() // IDS_PER_WORD + 1
        words = ids.groupBy(_word_index(word_count)).agg(
            F.bit_or(_bit_mask()).alias("bits")
        )
        words.write.parquet(folder.path)
        folder.create_text("_word_count", str(word_count))
        return cls.load(folder)

    @classmethod
    def load(cls, folder: Folder) -> IdBloomFilter:
        words = folder.spark.read.schema("word bigint, bits bigint").parquet(
            folder.path
        )
        return cls(words, int(folder.read_text("_word_count")))

    def screen(self, events: DataFrame) -> DataFrame:
        """Add `maybe_seen`, which is true for every ID in the filter and for occasional false positives."""
        probed = events.withColumn("word", _word_index(self.word_count)).join(
            self.words, "word", "left"
        )
        all_bits_set = F.col("bits").bitwiseAND(_bit_mask()) == _bit_mask()
        return probed.select(
            *events.columns, F.coalesce(all_bits_set, F.lit(False)).alias("maybe_seen")
        )


def confirm_seen(screened: DataFrame, ids: DataFrame) -> DataFrame:
    """Add the exact membership flag `seen`. Only rows where `maybe_seen` is true are joined to `ids`."""
    seen_ids = ids.select("event_id").distinct().withColumn("seen", F.lit(True))
    verified = (
        screened.filter("maybe_seen")
        .join(seen_ids, "event_id", "left")
        .fillna({"seen": False})
    )
    return verified.unionByName(
        screened.filter(~F.col("maybe_seen")).withColumn("seen", F.lit(False))
    )


def _word_index(word_count: int) -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(word_count)).alias("word")


def _bit_mask() -> Column:
    second_hash = F.xxhash64("event_id", F.lit(1))
    offsets = (
        F.shiftright(second_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_ID)
    )
    return reduce(
        lambda mask, offset: mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        ),
        offsets,
        F.lit(0).cast("bigint"),
    )
