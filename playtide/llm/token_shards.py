"""Tokenized documents stored as wavelet matrices, with one compressed file per shard.

A shard holds whole documents in ascending id order. It is stored as a single-row, Zstandard-compressed
Parquet file (`SHARD_SCHEMA`), so Spark can commit it on any file system even when tasks are retried.
Each file independently supports looking up tokens by position, counting them and locating them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.folders import Folder
from playtide.llm.arrays import to_binary_array, lengths_to_bounds, flatten_list_array
from playtide.llm.byte_bpe import ENCODING_SLICE_BYTES, ByteBpe
from playtide.llm.documents import deduplicate_by_doc_id, sanitize_text
from playtide.llm.tasks import (
    Columns,
    arrow_schema,
    record_batch,
    broadcast_with_code,
    slice_ranges,
)
from playtide.llm.wavelet import BitPlane, WaveletMatrix
from playtide.runtime import get_shuffle_partitions

# Each task writes one `run` of consecutive shards. `offset` is the shard's token offset within its run,
# and `lengths` holds the token count of each document.
SHARD_SCHEMA = (
    "run int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>,"
    " planes array<binary>, directories array<binary>"
)
RUNS_FILE = "runs.json"


class Shard:
    """A shard file loaded inside a task. `start` is the global position of its first token."""

    def __init__(self, row: pa.RecordBatch, run_bounds: np.ndarray):
        self.start = int(run_bounds[row["run"][0].as_py()]) + row["offset"][0].as_py()
        self.doc_ids = flatten_list_array(row["doc_ids"])[0]
        self.bounds = lengths_to_bounds(flatten_list_array(row["lengths"])[0])
        planes = map(BitPlane, row["planes"][0].as_py(), row["directories"][0].as_py())
        self.matrix = WaveletMatrix(int(self.bounds[-1]), list(planes))


@dataclass(frozen=True)
class TokenShards:
    """A folder of `shards` and per-run token counts. Positions are token offsets across all documents in id order."""

    folder: Folder

    def write(
        self,
        docs: DataFrame,
        tokenizer: ByteBpe,
        eos_id: int,
        shard_tokens: int = 1 << 22,
    ) -> TokenShards:
        """Tokenize each document, append `eos_id` and write the shards. The folder must not already contain shards.

        A shard is flushed after the document that brings it to `shard_tokens`, so documents are never split.
        Null or empty text encodes to just `eos_id`. Rows are deduplicated with `deduplicate_by_doc_id`,
        and empty input produces no shards.
        """
        spark = self.folder.spark
        tokenizer_bc = broadcast_with_code(spark, tokenizer)
        schema = arrow_schema(SHARD_SCHEMA)
        n_runs = get_shuffle_partitions(spark)

        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            run, offset = TaskContext.get().partitionId(), 0
            for shard_docs in _pack_into_shards(
                _encode_documents(batches, tokenizer_bc.value, eos_id), shard_tokens
            ):
                n_tokens, *contents = _build_shard_row(shard_docs)
                yield record_batch(
                    [[value] for value in (run, offset, n_tokens, *contents)], schema
                )
                offset += n_tokens

        deduplicated_df = deduplicate_by_doc_id(docs).select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        sorted_df = deduplicated_df.repartitionByRange(
            n_runs, "doc_id"
        ).sortWithinPartitions("doc_id")
        options = {
            "compression": "zstd",
            "maxRecordsPerFile": 1,
            "parquet.enable.dictionary": False,
        }
        sorted_df.mapInArrow(build_shards, SHARD_SCHEMA).write.options(
            **options
        ).parquet((self.folder / "shards").path)

        tokens_per_run = dict(self.files().groupBy("run").sum("n_tokens").collect())
        self.folder.create_text(
            RUNS_FILE, json.dumps([tokens_per_run.get(run, 0) for run in range(n_runs)])
        )
        return self

    def files(self) -> DataFrame:
        """Read the shards as one `SHARD_SCHEMA` row per file."""
        return self.folder.spark.read.schema(SHARD_SCHEMA).parquet(
            (self.folder / "shards").path
        )

    def documents(self) -> DataFrame:
        """Return each `doc_id` with its `start`, `n_tokens` and `tokens` (ids as little-endian 32-bit integers)."""

        def read_documents(shard: Shard) -> Columns:
            tokens = to_binary_array(
                shard.matrix.all_ids().astype("<u4"), 4 * shard.bounds
            )
            return (
                shard.doc_ids,
                shard.start + shard.bounds[:-1],
                np.diff(shard.bounds),
                tokens,
            )

        return self._map(
            self.files(),
            read_documents,
            "doc_id bigint, start bigint, n_tokens bigint, tokens binary",
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the `token` at each `position` in [start, stop), without decoding the rest of any shard."""

        def read_tokens(shard: Shard) -> Columns:
            positions = np.arange(
                max(start - shard.start, 0),
                min(stop - shard.start, shard.matrix.length),
            )
            chunks = np.array_split(positions, len(positions) // 65_536 + 1)
            return shard.start + positions, np.concatenate(
                [shard.matrix.access(chunk) for chunk in chunks]
            )

        run_bounds = self._run_bounds()
        first_run, last_run = (
            np.searchsorted(run_bounds, [start, stop - 1], side="right") - 1
        ).tolist()
        shard_start = F.lit(run_bounds)[F.col("run")] + F.col("offset")
        overlaps = (
            F.col("run").between(first_run, last_run)
            & (shard_start < stop)
            & (shard_start + F.col("n_tokens") > start)
        )
        return self._map(
            self.files().filter(overlaps), read_tokens, "position bigint, token int"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token`, using two rank queries per bit plane in each shard."""
        token_ids = np.array(sorted(set(tokens)), np.int64)

        def count_tokens(shard: Shard) -> Columns:
            return token_ids, shard.matrix.rank(
                token_ids, np.full(len(token_ids), shard.matrix.length)
            )

        counts_df = self._map(
            self.files(), count_tokens, "token int, occurrences bigint"
        )
        return counts_df.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def find(self, token: int) -> DataFrame:
        """Return the `doc_id`, `offset` within the document and global `position` of every occurrence of a token."""

        def find_token(shard: Shard) -> Columns:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            return (
                shard.doc_ids[doc_indices],
                positions - shard.bounds[doc_indices],
                shard.start + positions,
            )

        return self._map(
            self.files(), find_token, "doc_id bigint, offset bigint, position bigint"
        )

    def _run_bounds(self) -> np.ndarray:
        return lengths_to_bounds(json.loads(self.folder.read_text(RUNS_FILE)))

    def _map(
        self, shards_df: DataFrame, func: Callable[[Shard], Columns], schema: str
    ) -> DataFrame:
        output_schema = arrow_schema(schema)
        run_bounds = self._run_bounds()

        def open_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(batch.num_rows):
                    yield record_batch(
                        func(Shard(batch.slice(row_index, 1), run_bounds)),
                        output_schema,
                    )

        return shards_df.mapInArrow(open_shards, schema)


EncodedDocument = tuple[int, np.ndarray]


def _encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: ByteBpe, eos_id: int
) -> Iterator[EncodedDocument]:
    token_dtype = np.min_scalar_type(max(tokenizer.size - 1, eos_id))
    for batch in batches:
        for row_slice in slice_ranges(batch["text"], ENCODING_SLICE_BYTES):
            token_ids, bounds = tokenizer.encode(batch["text"][row_slice])
            ids_with_eos = np.insert(token_ids.astype(token_dtype), bounds[1:], eos_id)
            doc_bounds = (bounds + np.arange(len(bounds))).tolist()
            for doc_id, start, stop in zip(
                batch["doc_id"][row_slice].to_pylist(), doc_bounds, doc_bounds[1:]
            ):
                yield doc_id, ids_with_eos[start:stop]


def _pack_into_shards(
    documents: Iterable[EncodedDocument], shard_tokens: int
) -> Iterator[list[EncodedDocument]]:
    shard_docs, n_tokens = [], 0
    for document in documents:
        shard_docs.append(document)
        n_tokens += len(document[1])
        if n_tokens >= shard_tokens:
            yield shard_docs
            shard_docs, n_tokens = [], 0
    if shard_docs:
        yield shard_docs


def _build_shard_row(shard_docs: list[EncodedDocument]) -> tuple:
    doc_ids, token_ids = zip(*shard_docs)
    matrix = WaveletMatrix.of(np.concatenate(token_ids))
    planes = [plane.bits for plane in matrix.planes]
    directories = [plane.directory for plane in matrix.planes]
    return matrix.length, doc_ids, list(map(len, token_ids)), planes, directories
