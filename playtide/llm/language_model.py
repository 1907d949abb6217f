"""Score a corpus with an unpruned n-gram model trained on that corpus.

The model is as large as the corpus, so it is never collected in one place. The corpus is split into
blocks. Each block sends its distinct n-grams and local counts to hash-partitioned shards, which return
the global counts. The block then builds and traverses the part of the backoff automaton reachable from
its texts. An n-gram is sent once per block regardless of its frequency, and is identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_bounds,
    flatten_list_array,
    concat_ranges,
    row_sums,
    run_bounds,
    unique_counts,
)
from playtide.llm.automaton import END_TOKEN, BackoffAutomaton, NgramTable, Smoothing
from playtide.llm.documents import deduplicate_by_doc_id, select_texts
from playtide.llm.tasks import Columns, arrow_schema, map_slices, record_batch
from playtide.llm.words import WHITESPACE_TRANSLATION, WordBatch, sliding_hashes
from playtide.runtime import (
    materialize_with_metric,
    shuffle_cleanup,
    get_shuffle_partitions,
)

# `words` holds the block's distinct word hashes; `tokens` holds compressed indices into `words`.
BLOCK_SCHEMA = (
    "block bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, trains array<boolean>,"
    " words binary, tokens binary"
)
COUNT_REQUEST_SCHEMA = "block bigint, shard int, grams array<bigint>, counts array<int>"
COUNT_RESPONSE_SCHEMA = (
    "block bigint, shard int, totals array<bigint>, seen bigint, occurrences bigint"
)
SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"

END_TOKEN_HASH = GOLDEN_RATIO_64
NGRAMS_PER_SHARD = 1 << 20


class TokenBlock:
    """A batch of complete texts packed into one row of tokens, with an end token after each text."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.doc_ids, self.lengths, self.trains = (
            flatten_list_array(row[name])[0]
            for name in ("doc_ids", "lengths", "trains")
        )
        self.words = np.frombuffer(row["words"][0].as_py(), np.uint64)
        byte_planes = pa.decompress(
            row["tokens"][0].as_py(), 4 * int(self.lengths.sum()), "zstd"
        )
        self.tokens = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<i4")
            .ravel()
        )

    @staticmethod
    def pack(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(batch["text"], WHITESPACE_TRANSLATION)
        # The leading end token gets dictionary index 0.
        encoded = pa.array(
            np.insert(words.hashes(), words.bounds, END_TOKEN_HASH)
        ).dictionary_encode()
        tokens = encoded.indices.to_numpy()[1:]
        packed = pa.compress(
            tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(),
            "zstd",
            asbytes=True,
        )
        doc_ids = batch["doc_id"].to_pylist()
        is_train = batch["trains"].to_pylist()
        row = (
            doc_ids[0],
            len(tokens),
            doc_ids,
            words.counts + 1,
            is_train,
            encoded.dictionary.to_numpy().tobytes(),
            packed,
        )
        return [[value] for value in row]

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and hash of every n-gram. An n-gram may start with the end token before its text."""
        padded = np.pad(self.tokens, (order - 1, 0), constant_values=END_TOKEN)
        positions = np.flatnonzero(concat_ranges(0, self.lengths) >= order - 2)
        return positions, sliding_hashes(self.words[padded], order)[positions]

    def longer_grams(self, counts_by_order: list[np.ndarray]) -> Iterator[NgramTable]:
        """Yield the n-gram tables of order 2 and above, given each order's global counts sorted by hash."""
        lower_order_ids = self.tokens.astype(np.int64)
        for order, counts in enumerate(counts_by_order, start=2):
            positions, hashes = self.grams(order)
            sort_indices = np.argsort(hashes)
            positions = positions[sort_indices]
            bounds = run_bounds(hashes[sort_indices])
            ngram_ends = positions[bounds[:-1]]
            # At position 0, index -1 wraps around to the block's last token, which is also an end token.
            yield NgramTable(
                counts,
                lower_order_ids[ngram_ends - 1],
                lower_order_ids[ngram_ends],
                self.tokens[ngram_ends],
            )
            lower_order_ids = np.zeros_like(lower_order_ids)
            lower_order_ids[positions] = np.repeat(
                np.arange(len(ngram_ends)), np.diff(bounds)
            )


def score_with_language_model(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Train on the documents where `trains` is true, then score all documents.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Returns each
    `doc_id` with `n_tokens`, the number of those seen in training (`n_known`), the total `train_tokens`
    and two base-10 log-probabilities: `score` under the full model, and `base_score` under the unigram
    model with add-one smoothing over the vocabulary plus one unknown token.

    A null or empty text contains only the end token, and a null in `trains` is treated as false. Without
    training documents every token is unknown, so scores are 0. Input rows are deduplicated with
    `deduplicate_by_doc_id`.
    """
    texts = select_texts(
        deduplicate_by_doc_id(docs), F.coalesce(trains, F.lit(False)).alias("trains")
    )
    blocks = map_slices(texts, TokenBlock.pack, BLOCK_SCHEMA, limit=block_bytes)
    blocks, total_tokens = materialize_with_metric(
        blocks, F.coalesce(F.sum("n_tokens"), F.lit(0))
    )
    num_shards = max(
        total_tokens // NGRAMS_PER_SHARD, 2 * get_shuffle_partitions(docs.sparkSession)
    )

    responses, (vocab_size, train_tokens) = _aggregate_ngram_counts(
        blocks, 1, num_shards
    )
    for ngram_order in range(2, order + 1):
        responses = responses.union(
            _aggregate_ngram_counts(blocks, ngram_order, num_shards)[0]
        )
    schema = arrow_schema(SCORE_SCHEMA)

    def score_block(row: pa.Table, shard_counts: pa.Table) -> pa.Table:
        block, shard_counts = TokenBlock(row), shard_counts.sort_by("shard")
        totals = [
            flatten_list_array(
                shard_counts["totals"].filter(pc.equal(shard_counts["order"], n + 1))
            )[0]
            for n in range(order)
        ]
        unigram_counts = np.empty_like(totals[0])
        unigram_counts[np.argsort(block.words)] = totals[0]
        base_probs = (unigram_counts + 1) / (train_tokens + vocab_size + 1)
        automaton = BackoffAutomaton(
            unigram_counts, base_probs, block.longer_grams(totals[1:]), smoothing
        )
        bounds = lengths_to_bounds(block.lengths)
        columns = (
            block.doc_ids,
            block.lengths,
            row_sums((unigram_counts > 0)[block.tokens], bounds, np.int64),
            np.full(len(block.doc_ids), train_tokens),
            row_sums(np.log10(base_probs)[block.tokens], bounds),
            row_sums(automaton.traverse(block.tokens), bounds),
        )
        return pa.table(record_batch(columns, schema))

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, SCORE_SCHEMA)
    )


def _aggregate_ngram_counts(
    blocks: DataFrame, order: int, num_shards: int
) -> tuple[DataFrame, list[int]]:
    """Return global training counts for each block's n-grams of one order, plus the distinct and total counts."""
    schema = arrow_schema(COUNT_RESPONSE_SCHEMA)

    def build_count_requests(row: pa.RecordBatch) -> Columns:
        block = TokenBlock(row)
        positions, hashes = block.grams(order)
        ngrams, counts = unique_counts(hashes)
        held_out_ngrams, held_out_counts = unique_counts(
            hashes[np.repeat(~block.trains, block.lengths)[positions]]
        )
        counts[np.searchsorted(ngrams, held_out_ngrams)] -= held_out_counts
        shard_ids = ((ngrams >> 32) * num_shards >> 32).view(np.int64)
        bounds = run_bounds(shard_ids)
        block_ids = np.full(len(bounds) - 1, row["block"][0].as_py())
        return (
            block_ids,
            shard_ids[bounds[:-1]],
            to_list_array(ngrams.view(np.int64), bounds),
            to_list_array(counts, bounds),
        )

    def build_count_responses(requests: pa.Table) -> pa.Table:
        ngrams, bounds = flatten_list_array(requests["grams"])
        ngram_ids = pa.array(ngrams).dictionary_encode().indices.to_numpy()
        totals = np.bincount(
            ngram_ids, flatten_list_array(requests["counts"])[0]
        ).astype(np.int64)
        # Only the first response carries the shard's contribution to the corpus statistics.
        is_first = np.arange(len(requests)) == 0
        keys = (requests[name].combine_chunks() for name in ("block", "shard"))
        columns = (
            *keys,
            to_list_array(totals[ngram_ids], bounds),
            is_first * np.count_nonzero(totals),
            is_first * totals.sum(),
        )
        return pa.table(record_batch(columns, schema))

    requests = map_slices(
        blocks, build_count_requests, COUNT_REQUEST_SCHEMA, by="tokens", limit=1
    )
    responses = requests.groupBy("shard").applyInArrow(
        build_count_responses, COUNT_RESPONSE_SCHEMA
    )
    stats_expr = F.array(
        *(F.coalesce(F.sum(name), F.lit(0)) for name in ("seen", "occurrences"))
    )
    with shuffle_cleanup(blocks.sparkSession):
        responses, statistics = materialize_with_metric(responses, stats_expr)
    return responses.select(
        "block", F.lit(order).alias("order"), "shard", "totals"
    ), list(statistics)
