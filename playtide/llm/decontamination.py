"""Detect benchmark contamination in a corpus using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of positional shingles. A document span that meets the
containment threshold must include one of the window's rarest shingles (the prefix). Only prefixes are
joined with the corpus, so common phrases generate no candidates. Candidates that pass the length and
position filters are verified against the actual words, so hash collisions cannot cause false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtide.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    repeat_row_indices,
    concat_ranges,
    unique_counts,
)
from playtide.llm.documents import (
    deduplicate_by_doc_id,
    select_texts,
    sanitize_text,
    exclude_docs,
)
from playtide.llm.expressions import let
from playtide.llm.tasks import Columns, map_slices, broadcast_with_code
from playtide.llm.words import ALPHANUMERIC_TRANSLATION, WordBatch, sliding_hashes
from playtide.operators.joins import lookup_join, skew_join
from playtide.runtime import materialize, materialize_with_metric

# The Bloom filter allocates at least one 64-bit block per shingle, capped at 2^22 blocks (32 MiB).
MAX_BLOOM_FILTER_BITS = 22


class BloomFilter:
    """A size-bounded Bloom filter that prunes most of the corpus before the joins, with no false negatives."""

    def __init__(self, bits: int, widths: list[int]):
        self.bits, self.widths = bits, widths
        self.blocks = np.zeros(1 << bits, np.uint64)

    def passing(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each shingle that passes the filter, in word order."""
        hashes = words.hashes()
        candidates = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        ]
        for width in self.widths:
            shingles = sliding_hashes(hashes, width)
            blocks = self.blocks[(shingles >> 64 - self.bits).view(np.int64)]
            starts = np.flatnonzero(
                (blocks >> (shingles >> 8 & 63)) & (blocks >> (shingles >> 16 & 63)) & 1
                != 0
            )
            text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
            in_bounds = starts + width <= words.bounds[text_idx + 1]
            candidates.append(
                (
                    text_idx[in_bounds],
                    starts[in_bounds],
                    shingles[starts[in_bounds]].view(np.int64),
                )
            )
        text_idx, starts, shingles = map(np.concatenate, zip(*candidates))
        sort_order = np.argsort(starts, kind="stable")
        return text_idx[sort_order], starts[sort_order], shingles[sort_order]


def _screen(shingles: DataFrame, n_shingles: int, widths: list[int]) -> Broadcast:
    bloom_filter = BloomFilter(
        min(n_shingles.bit_length() + 1, MAX_BLOOM_FILTER_BITS), widths
    )
    shingle = F.col("shingle")
    mask = F.expr(
        "shiftleft(1L, int(shingle >>> 8 & 63)) | shiftleft(1L, int(shingle >>> 16 & 63))"
    )
    block_masks = (
        shingles.groupBy(F.shiftrightunsigned(shingle, 64 - bloom_filter.bits))
        .agg(F.bit_or(mask))
        .toArrow()
    )
    bloom_filter.blocks[block_masks[0].to_numpy()] = (
        block_masks[1].to_numpy().view(np.uint64)
    )
    return broadcast_with_code(shingles.sparkSession, bloom_filter)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return each `doc_id` with its `n_words`, matched `spans`, their `item_ids` and matched word count (`n_hit`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of a benchmark item (`item_id`, `text`), or the whole item if shorter.
    A window matches where the fraction of its shingles that align by position is at least `min_containment`;
    1 requires an exact match. Each span has a 0-based `start` and a `length`, both in words.
    `item_ids` holds sorted, distinct strings.

    Null and empty texts have no words. Items with a null id still match but are omitted from `item_ids`.
    Documents are deduplicated with `deduplicate_by_doc_id`. An empty benchmark produces no matches.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment is a share above 0.")
    corpus = select_texts(deduplicate_by_doc_id(docs))
    windows = _build_benchmark_windows(benchmark, window_words, shingle_words)
    windows = windows.withColumn(
        "needed",
        F.ceil(F.size("shingles") * F.lit(min_containment).cast("decimal(10, 9)")),
    )
    summary = F.array_prepend(
        F.collect_set(F.col("width").cast("bigint")), F.count("*")
    )
    windows, (count, *widths) = materialize_with_metric(windows, summary)

    prefixes = _select_prefix_shingles(windows, corpus, count * window_words, widths)
    prefixes, count = materialize_with_metric(prefixes, F.count("*"))
    doc_probes = materialize(
        _extract_probes(corpus, _screen(prefixes, count, widths), window_words - 1)
    )

    start = F.col("position") - F.col("offset")
    length = F.size("words")
    matches = (
        skew_join(
            doc_probes.select("doc_id", "n_words", F.inline("probes")),
            prefixes,
            "shingle",
        )
        .filter(length <= F.col("n_words"))
        .filter(start.between(0, F.col("n_words") - length))
        .filter(
            _count_aligned_shingles(start - F.col("context_start")) >= F.col("needed")
        )
    )
    doc_matches = matches.groupBy("doc_id").agg(
        F.array_sort(
            F.collect_set(F.struct(start.alias("start"), length.alias("length")))
        ).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    spans, item_ids = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    all_docs = (
        doc_probes.select("doc_id", "n_words")
        .join(doc_matches, "doc_id", "left")
        .select("doc_id", "n_words", spans, item_ids)
    )
    return all_docs.withColumn("n_hit", _count_covered_words(F.col("spans")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the documents in which `find_contamination` finds no matches, preserving all columns."""
    return exclude_docs(
        deduplicate_by_doc_id(docs),
        find_contamination(docs, benchmark, **options).filter(F.size("spans") > 0),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return the distinct windows with their `words`, `shingles` (of `width` words each) and `item_ids`."""

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(batch["text"], ALPHANUMERIC_TRANSLATION)
        window_sizes = np.minimum(words.counts, window_words)
        windows_per_item = np.where(
            window_sizes > 0, words.counts - window_sizes + 1, 0
        )
        starts = concat_ranges(words.bounds[:-1], windows_per_item)
        lengths = np.repeat(window_sizes, windows_per_item)
        widths = np.minimum(lengths, shingle_words)
        shingles_per_window = lengths - widths + 1
        shingle_starts = concat_ranges(starts, shingles_per_window)
        shingle_widths = np.repeat(widths, shingles_per_window)
        hashes = words.hashes()
        shingles = np.zeros(len(shingle_starts), np.uint64)
        for width in set(widths.tolist()):
            shingles[shingle_widths == width] = sliding_hashes(hashes, width)[
                shingle_starts[shingle_widths == width]
            ]
        word_lists = to_list_array(
            words.spelled(concat_ranges(starts, lengths)), lengths_to_bounds(lengths)
        )
        item_ids = batch["item_id"].take(repeat_row_indices(windows_per_item))
        return (
            item_ids,
            word_lists,
            widths,
            to_list_array(
                shingles.view(np.int64), lengths_to_bounds(shingles_per_window)
            ),
        )

    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    )
    windows = map_slices(
        items,
        extract_windows,
        "item_id string, words array<string>, width int, shingles array<bigint>",
    )
    return windows.groupBy("words", "width", "shingles").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )


def _select_prefix_shingles(
    windows: DataFrame, corpus: DataFrame, max_shingles: int, widths: list[int]
) -> DataFrame:
    """Select each window's k + 1 rarest shingles and their `offset`, where k is the number of mismatches allowed."""
    window_shingles = windows.select(
        "*", F.posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter_bc = _screen(window_shingles, max_shingles, widths)

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        return unique_counts(
            bloom_filter_bc.value.passing(
                WordBatch(batch["text"], ALPHANUMERIC_TRANSLATION)
            )[2]
        )

    corpus_counts = map_slices(
        corpus.select("text"), count_shingles, "shingle bigint, uses bigint"
    )
    frequencies = (
        corpus_counts.union(window_shingles.select("shingle", F.lit(1)))
        .groupBy("shingle")
        .agg(F.sum("uses").alias("uses"))
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("words").orderBy("uses", "shingle", "offset")
    )
    return (
        lookup_join(window_shingles, materialize(frequencies), "shingle")
        .withColumn("rarity", rarity_rank)
        .filter(F.col("rarity") <= F.size("shingles") - F.col("needed") + 1)
        .select("shingle", "offset", "words", "width", "needed", "item_ids")
    )


def _extract_probes(
    corpus: DataFrame, bloom_filter_bc: Broadcast, context_radius: int
) -> DataFrame:
    """Return each document's `n_words` and `probes`: candidate prefix shingles with their context words."""

    def find_probes(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(batch["text"], ALPHANUMERIC_TRANSLATION)
        text_idx, starts, shingles = bloom_filter_bc.value.passing(words)
        text_starts = words.bounds[text_idx]
        context_starts = np.maximum(starts - context_radius, text_starts)
        lengths = (
            np.minimum(starts + context_radius + 1, words.bounds[text_idx + 1])
            - context_starts
        )
        context = to_list_array(
            words.spelled(concat_ranges(context_starts, lengths)),
            lengths_to_bounds(lengths),
        )
        fields = {
            "shingle": shingles,
            "position": starts - text_starts,
            "context_start": context_starts - text_starts,
            "context": context,
        }
        probes = pa.record_batch(fields).to_struct_array()
        return (
            batch["doc_id"],
            words.counts,
            to_list_array(probes, np.searchsorted(text_idx, np.arange(len(batch) + 1))),
        )

    probe_schema = "struct<shingle: bigint, position: int, context_start: int, context: array<string>>"
    return map_slices(
        corpus,
        find_probes,
        f"doc_id bigint, n_words bigint, probes array<{probe_schema}>",
    )


def _count_aligned_shingles(context_offset: Column) -> Column:
    """Count the shingles of the window `words` that match `context` by position, starting at `context_offset`."""

    def count_matches(word_matches: Column) -> Column:
        positions = F.sequence(F.lit(1), F.size(word_matches) - F.col("width") + 1)
        return F.size(
            F.filter(
                positions,
                lambda position: F.array_min(
                    F.slice(word_matches, position, F.col("width"))
                ),
            )
        )

    return let(
        F.transform(
            "words",
            lambda word, index: word.eqNullSafe(
                F.get("context", context_offset + index)
            ),
        ),
        count_matches,
    )


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["start"] + span["length"])
        n_words = acc["words"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(end.alias("end"), n_words.alias("words"))

    initial = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(spans, initial, merge_span)["words"].cast("bigint")
