"""Cluster near-duplicate documents into classes using DartMinHash LSH and exact verification.

Documents with a matching band share a bucket, whose lowest id is its pivot. Buckets with the same pivot
form a candidate group, so every candidate pair appears in at least one group. Each task processes a cell
(a bounded subset of a group), computes exact similarities and emits only the edges needed to connect
similar texts. Candidate pairs are never materialized.

A small group fits in one cell. A large group is split into overlapping cells, which resolves a cluster
of duplicates in linear time. If the group still contains several classes, the documents that could match
another class are compared in pairs of blocks, so no candidate is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    mix64,
    repeat_row_indices,
    row_sums,
    unique_counts_per_row,
)
from playtide.llm.darts import dart_minhash
from playtide.llm.documents import (
    join_doc_metadata,
    deduplicate_by_doc_id,
    select_texts,
    exclude_docs,
)
from playtide.llm.groups import filter_duplicate_groups
from playtide.llm.tasks import Columns, map_slices
from playtide.llm.words import WHITESPACE_TRANSLATION, WordBatch, shingles
from playtide.operators.graphs import connected_components
from playtide.runtime import materialize, materialize_with_metric, shuffle_cleanup

# Work per cell can be quadratic in its size, so groups that must be split anyway get FINER_CUT times as many cells.
# About BRIDGES_PER_CELL documents per cell are replicated to a second cell to keep large clusters connected.
FINER_CUT, BRIDGES_PER_CELL = 4, 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for weighted Jaccard similarity over word shingles, weighted by occurrence count.

    Texts are split on ASCII whitespace, with A-Z lowercased. The default bands miss about 5 in
    100,000 pairs at the threshold, and fewer at higher similarities.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5

    def weighted_sets(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat arrays of each text's distinct shingles and their weights, plus the row bounds."""
        return unique_counts_per_row(
            *shingles(WordBatch(texts, WHITESPACE_TRANSLATION), self.shingle_words)
        )

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        """Return each document's id, total shingle weight and band hashes."""
        elements, weights, bounds = self.weighted_sets(batch["text"])
        signatures = dart_minhash(
            elements, weights, bounds, self.bands * self.band_size
        ).view(np.uint64)
        band_hashes = np.tile(mix64(np.arange(self.bands, dtype=np.uint64)), len(batch))
        for coordinate in signatures.reshape(-1, self.band_size).T:
            band_hashes = mix64(band_hashes + coordinate)
        bands = to_list_array(
            band_hashes.view(np.int64), self.bands * np.arange(len(batch) + 1)
        )
        return batch["doc_id"], row_sums(weights, bounds), bands

    def spanning_links(self, cell: pa.Table) -> pa.Table:
        """Return the edges needed to connect all similar texts in a cell, given the `known` classes."""
        elements, weights, bounds = self.weighted_sets(cell["text"])
        totals = row_sums(weights, bounds)
        elements = pa.array(elements).dictionary_encode().indices.to_numpy()
        doc_freqs = np.bincount(elements)
        # Prune shingles unique to one text, which add no overlap, and texts with too many to reach the threshold.
        is_shared = doc_freqs[elements] > 1
        is_candidate = row_sums(weights * is_shared, bounds) / totals >= self.threshold
        is_shared &= np.repeat(is_candidate, np.diff(bounds))
        elements = elements[is_shared]
        weights = weights[is_shared]
        bounds = lengths_to_bounds(is_shared)[bounds]

        doc_ids = cell["doc_id"].to_numpy()
        classes = cell["known"].to_numpy().copy()
        edges = []
        _, first_indices, class_sizes = np.unique(
            classes, return_index=True, return_counts=True
        )
        anchor = first_indices[class_sizes.argmax()]
        probe_weights = np.zeros(len(doc_freqs), weights.dtype)
        for index in (anchor, *range(len(doc_ids))):
            # Every cross-class pair has a document outside the anchor's class, so it is compared from that side.
            if (
                not is_candidate[index]
                or index != anchor
                and classes[index] == classes[anchor]
            ):
                continue
            doc_slice, is_candidate[index] = (
                slice(bounds[index], bounds[index + 1]),
                False,
            )
            probe_weights[elements[doc_slice]] = weights[doc_slice]
            overlaps = row_sums(np.minimum(probe_weights[elements], weights), bounds)
            probe_weights[elements[doc_slice]] = 0
            is_similar = (
                overlaps / (totals + totals[index] - overlaps) >= self.threshold
            )
            matches = np.flatnonzero(is_similar & (classes != classes[index]))
            matched_classes, first_indices = np.unique(
                classes[matches], return_index=True
            )
            edges += [
                (doc_ids[index], target_id)
                for target_id in doc_ids[matches[first_indices]]
            ]
            classes[np.isin(classes, matched_classes)] = classes[index]
        return pa.table(
            dict(zip(("source", "target"), np.array(edges, np.int64).reshape(-1, 2).T))
        )


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data a task holds at a time, on average. These don't affect the results."""

    documents: int = 1_000
    shingles: int = 1_000_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return each `doc_id` with its `class_id`, `class_size` and a `kept` flag.

    A class is a connected component of similar texts, identified by its lowest id. A text shorter than a
    shingle is treated as one shingle, so it matches only its duplicates. Null, empty and blank texts form
    one class. Input rows are deduplicated with `deduplicate_by_doc_id`, and empty input produces empty output.
    """
    texts = select_texts(deduplicate_by_doc_id(docs))
    with shuffle_cleanup(docs.sparkSession):
        sketches = materialize(
            map_slices(
                texts,
                similarity.sketch,
                "doc_id bigint, weight bigint, bands array<bigint>",
            )
        )
        bands = sketches.select("doc_id", "weight", F.explode("bands").alias("band"))
        buckets = filter_duplicate_groups(bands, "band", pivot=F.min("doc_id"))
        candidates = buckets.select("pivot", "doc_id", "weight").distinct()
        # Fraction of a cell's capacity that a document uses, capped so that any two documents fit in one cell.
        load = F.least(
            F.greatest(F.col("weight") / limits.shingles, F.lit(1 / limits.documents)),
            F.lit(0.5),
        )
        candidates = materialize(candidates.withColumn("load", load))
        candidates = filter_duplicate_groups(
            candidates, "pivot", cells=F.ceil(F.sum("load"))
        ).drop("group_size")
        candidates, has_large_groups = materialize_with_metric(
            join_doc_metadata(texts, candidates), F.max("cells") > 1
        )

        classes = _compute_classes(
            _verify_candidate_pairs(_assign_overlapping_cells(candidates), similarity)
        )
        if has_large_groups:
            large_groups = candidates.filter("cells > 1")
            group_texts = materialize(large_groups.select("doc_id", "text").distinct())
            cells = _build_block_pairs(
                _find_unresolved_candidates(
                    group_texts, large_groups.drop("text"), classes, similarity
                )
            )
            classes = _merge_classes(
                classes,
                _verify_candidate_pairs(
                    join_doc_metadata(group_texts, cells), similarity
                ),
            )

    labelled = _with_classes(sketches.select("doc_id"), classes)
    return labelled.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps (one per class), with all their columns."""
    return exclude_docs(
        deduplicate_by_doc_id(docs),
        find_near_duplicates(docs, **options).filter("NOT kept"),
    )


def _hash_bucket(num_buckets: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id", F.lit(seed)), num_buckets)


def _assign_overlapping_cells(candidates: DataFrame) -> DataFrame:
    num_cells = F.when(F.col("cells") > 1, FINER_CUT * F.col("cells")).otherwise(1)
    primary_cell = _hash_bucket(num_cells, 0)
    secondary_cell = _hash_bucket(num_cells, 1)
    is_bridge = _hash_bucket(F.lit(1 << 30), 2) / (
        1 << 30
    ) < FINER_CUT * BRIDGES_PER_CELL * F.col("load")
    cell = F.explode(
        F.array_distinct(
            F.array(
                primary_cell, F.when(is_bridge, secondary_cell).otherwise(primary_cell)
            )
        )
    )
    return candidates.select(
        "doc_id", "pivot", cell.alias("cell"), F.col("doc_id").alias("known"), "text"
    )


def _find_unresolved_candidates(
    texts: DataFrame,
    large_groups: DataFrame,
    classes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the members of multi-class groups that could still match another class.

    `inside` marks members of the group's largest class. A document can match another class only if the
    weighted fraction of its shingles found in other classes reaches the threshold. This prunes the many
    documents that merely share a passage.
    """
    mixed_agg = {"mixed": F.min("class_id") != F.max("class_id")}
    largest_class = F.max(F.struct("class_size", "class_id"))["class_id"]
    members = filter_duplicate_groups(
        _with_classes(large_groups, classes),
        "pivot",
        largest=largest_class,
        **mixed_agg,
    ).filter("mixed")
    in_largest = (F.col("class_id") == F.col("largest")).alias("inside")
    members = materialize(
        members.select("doc_id", "pivot", "load", "class_id", in_largest)
    )

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        elements, weights, bounds = similarity.weighted_sets(batch["text"])
        row_indices = repeat_row_indices(np.diff(bounds))
        id_columns = batch.select(["doc_id", "class_id"]).take(row_indices).columns
        return (
            *id_columns,
            elements.view(np.int64),
            weights,
            row_sums(weights, bounds)[row_indices],
        )

    member_texts = materialize(
        join_doc_metadata(texts, members.select("doc_id", "class_id").distinct())
    )
    schema = (
        "doc_id bigint, class_id bigint, shingle bigint, weight bigint, total bigint"
    )
    shared_shingles = filter_duplicate_groups(
        map_slices(member_texts, explode_shingles, schema), "shingle", **mixed_agg
    ).filter("mixed")
    overlap_ratios = shared_shingles.groupBy("doc_id").agg(
        (F.sum("weight") / F.max("total")).alias("share")
    )
    return materialize(
        members.join(
            overlap_ratios.filter(F.col("share") >= similarity.threshold),
            "doc_id",
            "left_semi",
        )
    )


def _build_block_pairs(unresolved: DataFrame) -> DataFrame:
    """Build cells that pair each block of documents outside the largest class with every other block."""
    in_largest = F.col("inside")
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    block_counts = {
        "outer": F.ceil(F.sum(F.when(~in_largest, F.col("load")).otherwise(0))),
        "inner": F.ceil(F.sum(F.when(in_largest, F.col("load")).otherwise(0))),
    }
    block = F.col("block")
    other_block = F.col("partner")
    return (
        filter_duplicate_groups(unresolved, "pivot", **block_counts)
        .filter(num_outer > 0)
        .withColumn(
            "block",
            F.when(in_largest, num_outer + _hash_bucket(num_inner, 0)).otherwise(
                _hash_bucket(num_outer, 0)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1,
                )
            ),
        )
        .filter((other_block != block) | (num_outer + num_inner == 1))
        .withColumn(
            "cell",
            F.least(block, other_block) * (num_outer + num_inner)
            + F.greatest(block, other_block),
        )
        .select("doc_id", "pivot", "cell", F.col("class_id").alias("known"))
    )


def _verify_candidate_pairs(
    cells: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_cell_edges(cell: pa.Table) -> pa.Table:
        return similarity.spanning_links(cell)

    return cells.groupBy("pivot", "cell").applyInArrow(
        find_cell_edges, "source bigint, target bigint"
    )


def _with_classes(df: DataFrame, classes: DataFrame) -> DataFrame:
    singleton_defaults = {
        "class_id": F.coalesce("class_id", "doc_id"),
        "class_size": F.coalesce("class_size", F.lit(1)),
    }
    return df.join(classes, "doc_id", "left").withColumns(singleton_defaults)


def _compute_classes(edges: DataFrame) -> DataFrame:
    """Run connected components to get the `class_id` and `class_size` of each `doc_id` that has an edge."""
    edges = materialize(edges)
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    return materialize(
        connected_components(nodes, edges).toDF("doc_id", "class_id", "class_size")
    )


def _merge_classes(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the classes connected by the additional edges."""
    edges, num_edges = materialize_with_metric(edges, F.count("*"))
    if not num_edges:
        return classes
    return _compute_classes(
        edges.union(classes.filter("doc_id != class_id").select("class_id", "doc_id"))
    )
