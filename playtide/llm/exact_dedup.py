"""Exact deduplication using composable polynomial fingerprints and byte-for-byte verification.

The fingerprint of the bytes b0, b1, ... is b0 + b1*x + b2*x^2 + ... modulo a prime. A chunk at byte
offset n therefore contributes its own fingerprint times x^n, so the chunks of a large document can
be hashed by different tasks and summed in any order. Fingerprints only identify candidates: documents
are considered duplicates only after all their chunks compare equal.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtide.llm.arrays import to_binary_array, repeat_row_indices, concat_ranges
from playtide.llm.documents import (
    join_doc_metadata,
    deduplicate_by_doc_id,
    select_texts,
    exclude_docs,
)
from playtide.llm.groups import filter_duplicate_groups
from playtide.llm.tasks import Columns, map_slices
from playtide.llm.words import concat_texts, text_bytes
from playtide.runtime import (
    materialize,
    materialize_with_metric,
    get_shuffle_partitions,
)

# (base, prime) pairs. Primes are below 2^31 so that the product of two residues fits in a bigint.
POLYNOMIALS = ((1_000_003, 2_147_483_647), (916_132_843, 2_147_483_629))

# Verification splits each group into lanes (salt buckets) of about COPIES_PER_LANE candidates,
# capped at LANES_PER_TASK lanes per shuffle partition.
COPIES_PER_LANE, LANES_PER_TASK = 16, 8


class ChunkHasher:
    """Computes polynomial hashes of chunks of up to `chunk_bytes`, and the multipliers for their offsets."""

    def __init__(self, chunk_bytes: int, polynomials: Sequence[tuple[int, int]]):
        if not 0 < chunk_bytes <= 1 << 24:
            raise ValueError(
                "A chunk has 1 to 2^24 bytes; the sum over a longer one could overflow."
            )
        self.chunk_bytes = chunk_bytes
        self.polynomials = polynomials
        self._primes = np.array([prime for _, prime in polynomials])
        self._powers = None

    def shift(self, offset: int) -> list[int]:
        return [pow(base, offset, prime) for base, prime in self.polynomials]

    def hash(self, chunk: bytes) -> np.ndarray:
        if self._powers is None:
            self._powers = np.ones((len(self._primes), 1), np.int64)
            while (num_powers := self._powers.shape[1]) < self.chunk_bytes:
                next_powers = (
                    self._powers
                    * np.array(self.shift(num_powers))[:, None]
                    % self._primes[:, None]
                )
                self._powers = np.hstack([self._powers, next_powers])
        return (
            self._powers[:, : len(chunk)]
            @ np.frombuffer(chunk, np.uint8).astype(np.int64)
            % self._primes
        )


def find_exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = True,
    chunk_bytes: int = 1 << 16,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return each `doc_id` with the largest id among identical texts (`keep_id`), `group_size` and a `kept` flag.

    `ignore_case` lowercases only A-Z. Null text is treated as empty. Input rows are deduplicated
    with `deduplicate_by_doc_id`, and empty input produces empty output.
    """
    texts = select_texts(deduplicate_by_doc_id(docs))
    fingerprints = materialize(
        compute_fingerprints(texts, ignore_case, chunk_bytes, polynomials)
    )
    # Each pass resolves one canonical document per fingerprint, plus its duplicates. Only collisions need another pass.
    pending, resolved = fingerprints, []
    while True:
        candidates = materialize(
            filter_duplicate_groups(pending, "fingerprint", keep_id=F.max("doc_id"))
        )
        compared = _verify_duplicate_candidates(
            join_doc_metadata(texts, candidates), ignore_case, chunk_bytes
        )
        compared, num_collisions = materialize_with_metric(
            compared, F.count_if(~F.col("equal"))
        )
        resolved.append(compared.filter("equal").select("doc_id", "keep_id"))
        if not num_collisions:
            break
        pending = fingerprints.join(compared.filter("NOT equal"), "doc_id", "left_semi")

    duplicates = filter_duplicate_groups(reduce(DataFrame.union, resolved), "keep_id")
    keep_id = F.coalesce("keep_id", "doc_id")
    return fingerprints.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that `find_exact_duplicates` keeps, with all their columns."""
    return exclude_docs(
        deduplicate_by_doc_id(docs),
        find_exact_duplicates(docs, **options).filter("NOT kept"),
    )


def compute_fingerprints(
    texts: DataFrame,
    ignore_case: bool,
    chunk_bytes: int,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Compute the `fingerprint` of each `doc_id`: its byte length and residues, independent of `chunk_bytes`.

    Single-chunk documents are hashed before the shuffle. Chunks of longer ones are repartitioned across all tasks.
    """
    hasher = ChunkHasher(chunk_bytes, polynomials)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        row_indices, offsets, chunks = _split_into_chunks(
            batch["text"], ignore_case, chunk_bytes
        )
        is_single_chunk = np.bincount(row_indices)[row_indices] == 1
        hashes = [
            hasher.hash(chunk) if single else None
            for chunk, single in zip(text_bytes(chunks), is_single_chunk)
        ]
        unhashed_chunks = pc.if_else(is_single_chunk, None, chunks)
        return (
            batch["doc_id"].take(row_indices),
            offsets,
            pc.binary_length(chunks),
            hashes,
            unhashed_chunks,
        )

    def hash_chunks(batch: pa.RecordBatch) -> Columns:
        pairs = zip(batch["hashes"].to_pylist(), batch["chunk"].to_pylist())
        hashes = [
            precomputed or hasher.hash(chunk).tolist() for precomputed, chunk in pairs
        ]
        return (
            batch["doc_id"],
            batch["length"],
            hashes,
            list(map(hasher.shift, batch["offset"].to_pylist())),
        )

    schema = (
        "doc_id bigint, offset bigint, length int, hashes array<bigint>, chunk binary"
    )
    chunks = map_slices(texts, split_batch, schema)
    schema = "doc_id bigint, length int, hashes array<bigint>, shifts array<bigint>"
    hashed = map_slices(
        chunks.repartition("doc_id", "offset"), hash_chunks, schema, by="chunk"
    )
    residues = [
        (F.sum(F.col("hashes")[index] * F.col("shifts")[index] % prime) % prime).alias(
            f"residue_{index}"
        )
        for index, (_, prime) in enumerate(polynomials)
    ]
    return hashed.groupBy("doc_id").agg(
        F.struct(F.sum("length").alias("length"), *residues).alias("fingerprint")
    )


def _split_into_chunks(
    texts: pa.Array, ignore_case: bool, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index, offset and bytes of every chunk. An empty text produces one empty chunk."""
    data, bounds = concat_texts(texts)
    chunk_counts = np.maximum(-(-np.diff(bounds) // chunk_bytes), 1)
    row_indices = repeat_row_indices(chunk_counts)
    offsets = chunk_bytes * concat_ranges(0, chunk_counts)
    chunk_bounds = np.append(bounds[row_indices] + offsets, len(data))
    return (
        row_indices,
        offsets,
        to_binary_array(data.lower() if ignore_case else data, chunk_bounds),
    )


def _verify_duplicate_candidates(
    candidates: DataFrame, ignore_case: bool, chunk_bytes: int
) -> DataFrame:
    """Check whether each candidate is `equal` to its canonical document (`keep_id`), which has the same length.

    Each canonical chunk is replicated to every lane (salt bucket) of its group, where it sorts first and
    is compared with the candidates' chunks. This spreads both large groups and long documents across tasks.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        row_indices, offsets, chunks = _split_into_chunks(
            batch["text"], ignore_case, chunk_bytes
        )
        return *batch.drop_columns("text").take(row_indices).columns, offsets, chunks

    schema = (
        "doc_id bigint, keep_id bigint, group_size bigint, offset bigint, chunk binary"
    )
    chunks = map_slices(
        candidates.select("doc_id", "keep_id", "group_size", "text"),
        split_batch,
        schema,
    )
    max_salts = LANES_PER_TASK * get_shuffle_partitions(candidates.sparkSession)
    num_salts = F.least(F.ceil(F.col("group_size") / COPIES_PER_LANE), F.lit(max_salts))
    doc_salt = F.array(F.pmod(F.xxhash64("doc_id"), num_salts))
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    salt = F.explode(
        F.when(F.col("doc_id") == F.col("keep_id"), all_salts).otherwise(doc_salt)
    )
    window = Window.partitionBy("keep_id", "offset", "lane").orderBy(F.desc("doc_id"))
    canonical_chunk = F.first("chunk").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        chunks.withColumn("lane", salt)
        .select("doc_id", "keep_id", (F.col("chunk") == canonical_chunk).alias("equal"))
        .groupBy("doc_id", "keep_id")
        .agg(F.bool_and("equal").alias("equal"))
    )
