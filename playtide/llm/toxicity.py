"""Toxicity scoring that is robust to obfuscated spelling.

Texts are normalized by `deobfuscation`, and each word gets the highest weight among its learned terms:
the word itself, or a stem of four to eight bytes. A logistic regression scores a text from its top-weighted
words and their frequency. Non-toxic words have zero weight, so insults aren't diluted in a long text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.llm.arrays import (
    to_list_array,
    derive_hashes,
    flatten_list_array,
    concat_ranges,
    row_sums,
    run_bounds,
    sigmoid,
    unique_counts,
)
from playtide.llm.deobfuscation import (
    PIECE_SLICE_BYTES,
    Deobfuscator,
    train_character_model,
)
from playtide.llm.documents import sample_labelled_docs, select_texts, sanitize_text
from playtide.llm.tasks import Columns, map_slices, broadcast_with_code, slice_ranges
from playtide.llm.words import ALPHANUMERIC_TRANSLATION, WordBatch, shingles
from playtide.runtime import materialize, materialize_with_metric, repartition_if_small

STEM_BYTES = range(4, 9)

# Minimum posterior probability that a term is toxic, and the expected number of toxic terms that sets the prior.
MIN_CREDENCE, EXPECTED_TERMS = 0.1, 100

# Minimum increase of a term's toxic rate over the base rate, as a fraction of the gap between the base rate and 1.
MIN_TERM_WEIGHT = 0.25

# Features per text: the top-k word weights without and with repeats, the log of the total weight of its
# distinct words, its log length and an intercept.
TOP_K_WORDS = 4
NUM_FEATURES = 2 * TOP_K_WORDS + 3

# Deduplication keeps an example if it has the lowest doc_id for at least ORIGINAL_HASHES of its
# COPY_HASHES MinHash values.
ORIGINAL_HASHES, COPY_HASHES = 10, 16

PREFILTER_BITS = 20


def _extract_terms(
    words: WordBatch, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, term hashes) for whole words, then for each stem length."""
    word_indices = np.arange(len(hashes))
    starts = words.starts
    lengths = words.lengths
    yield word_indices, hashes
    for stem_length in STEM_BYTES:
        longer = np.flatnonzero(lengths > stem_length)
        word_indices = word_indices[longer]
        starts = starts[longer]
        lengths = lengths[longer]
        yield word_indices, derive_hashes(
            words.leading_bytes(starts, stem_length), np.array([-stem_length])
        )


class Lexicon:
    """Sorted hashes of the terms associated with toxic texts."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        self._screen = np.zeros(1 << PREFILTER_BITS, bool)
        self._screen[terms >> 64 - PREFILTER_BITS] = True

    def features(
        self, texts: pa.Array, weights: np.ndarray, weight_rows: np.ndarray
    ) -> np.ndarray:
        """Return `NUM_FEATURES` features per deobfuscated text. Text i uses the term weights `weights[weight_rows[i]]`."""
        words = WordBatch(texts, ALPHANUMERIC_TRANSLATION)
        hashes = words.hashes()
        text_indices = words.texts_of_words()
        word_weights = np.zeros(len(words.starts))
        for word_indices, terms in _extract_terms(words, hashes):
            candidates = np.flatnonzero(
                self._screen[(terms >> 64 - PREFILTER_BITS).view(np.int64)]
            )
            term_indices = np.searchsorted(self.terms, terms[candidates]).clip(
                max=len(self.terms) - 1
            )
            candidate_words = word_indices[candidates]
            term_weights = weights[
                weight_rows[text_indices[candidate_words]], term_indices
            ] * (self.terms[term_indices] == terms[candidates])
            word_weights[candidate_words] = np.maximum(
                word_weights[candidate_words], term_weights
            )

        matches = np.flatnonzero(word_weights)
        distinct = matches[
            np.unique(
                derive_hashes(hashes[matches], text_indices[matches]), return_index=True
            )[1]
        ]
        top_weights = [
            _top_k_weights(word_weights[indices], text_indices[indices], len(texts))
            for indices in (distinct, matches)
        ]
        log_total = np.log1p(
            np.bincount(text_indices[distinct], word_weights[distinct], len(texts))
        )
        return np.column_stack(
            [
                *top_weights,
                log_total,
                np.log10(words.counts + 100) - 2,
                np.ones(len(texts)),
            ]
        )


def _top_k_weights(
    weights: np.ndarray, text_indices: np.ndarray, text_count: int
) -> np.ndarray:
    """Return each text's `TOP_K_WORDS` largest weights in descending order, padded with zeros."""
    sort_order = np.lexsort((-weights, text_indices))
    ranks = concat_ranges(0, np.bincount(text_indices))
    in_top_k = ranks < TOP_K_WORDS
    top_weights = np.zeros((text_count, TOP_K_WORDS))
    top_weights[text_indices[sort_order[in_top_k]], ranks[in_top_k]] = weights[
        sort_order[in_top_k]
    ]
    return top_weights


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Its size is bounded by the character model's table and by `max_terms`."""

    deobfuscator: Deobfuscator
    lexicon: Lexicon
    term_weights: np.ndarray
    coefficients: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        log_odds = [np.zeros(0)]
        for text_slice in slice_ranges(texts, PIECE_SLICE_BYTES):
            deobfuscated = self.deobfuscator.restore(texts[text_slice])
            for batch in map(deobfuscated.__getitem__, slice_ranges(deobfuscated)):
                features = self.lexicon.features(
                    batch, self.term_weights[None], np.zeros(len(batch), int)
                )
                log_odds.append((features * self.coefficients).sum(axis=1))
        return sigmoid(np.concatenate(log_odds))


@dataclass(frozen=True)
class BackgroundStats:
    """The examples' vocabulary size (`terms`) and the base toxic rate over all term-text pairs (`usual`)."""

    terms: int
    usual: float

    def rate(self, toxic, clean):
        return (toxic + self.usual) / (toxic + clean + 1)

    def lean(self, toxic, clean):
        return (self.rate(toxic, clean) - self.usual) / (1 - self.usual)

    def evidence(self, toxic, clean, log):
        """Return the log-odds that a term's rate differs from the base rate. Counts are columns or arrays; `log` must match."""
        rate = self.rate(toxic, clean)
        prior = EXPECTED_TERMS / max(self.terms, 1000 * EXPECTED_TERMS)
        return (
            math.log(prior)
            + toxic * log(rate / self.usual)
            + clean * log((1 - rate) / (1 - self.usual))
        )

    def weights(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        toxic = np.maximum(toxic, 0)
        clean = np.maximum(clean, 0)
        return sigmoid(self.evidence(toxic, clean, np.log)) * np.maximum(
            self.lean(toxic, clean), 0
        )


def deobfuscate_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Return each row's `doc_id` and its lowercased, deobfuscated `text`. Null text becomes an empty string."""
    return _restored(select_texts(docs), deobfuscator)


def _restored(df: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    broadcast_deobfuscator = broadcast_with_code(df.sparkSession, deobfuscator)

    def deobfuscate_batch(batch: pa.RecordBatch) -> Columns:
        return [
            (
                broadcast_deobfuscator.value.restore(batch[name])
                if name == "text"
                else batch[name]
            )
            for name in batch.schema.names
        ]

    return map_slices(
        df, deobfuscate_batch, df.schema.simpleString(), limit=PIECE_SLICE_BYTES
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train the character model on all texts, and learn up to `max_terms` terms from at most `max_examples` labelled ones.

    `labels` has `doc_id` and `label`, where 1 is toxic and null is ignored. Examples are deduplicated,
    as every rare word in a heavily duplicated toxic text would otherwise look toxic. Without toxic
    examples the model has no terms and rejects nothing.
    """
    deobfuscator = Deobfuscator(train_character_model(docs))
    examples = _deduplicate_examples(
        materialize(
            _restored(sample_labelled_docs(docs, labels, max_examples), deobfuscator)
        )
    )
    counts, background = _count_terms(examples)
    toxic, clean = F.col("toxic"), F.col("clean")
    evidence = background.evidence(toxic, clean, F.log)
    is_toxic_term = (background.lean(toxic, clean) >= MIN_TERM_WEIGHT) & (
        evidence >= math.log(MIN_CREDENCE / (1 - MIN_CREDENCE))
    )
    selected_terms = (
        counts.filter(is_toxic_term)
        .orderBy(evidence.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )

    sort_order = np.argsort(selected_terms["term"].to_numpy().view(np.uint64))
    terms, toxic, clean = (
        selected_terms[name].to_numpy()[sort_order]
        for name in ("term", "toxic", "clean")
    )
    lexicon = Lexicon(terms.view(np.uint64))
    # Leave-one-out weights exclude each example's own label, so the regression learns how terms perform on unseen texts.
    leave_one_out_weights = np.stack(
        [background.weights(toxic, clean - 1), background.weights(toxic - 1, clean)]
    )

    def extract_features(batch: pa.RecordBatch) -> Columns:
        features = lexicon.features(
            batch["text"], leave_one_out_weights, batch["label"].to_numpy()
        )
        return (
            batch["doc_id"],
            batch["label"],
            to_list_array(features.ravel(), NUM_FEATURES * np.arange(len(batch) + 1)),
        )

    training_data = map_slices(
        examples, extract_features, "doc_id bigint, label int, features array<double>"
    )
    training_data = training_data.toArrow().sort_by("doc_id")
    coefficients = _fit_logistic(
        flatten_list_array(training_data["features"])[0].reshape(-1, NUM_FEATURES),
        training_data["label"].to_numpy(),
    )
    return ToxicityModel(
        deobfuscator, lexicon, background.weights(toxic, clean), coefficients
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    def compute_minhashes(batch: pa.RecordBatch) -> Columns:
        shingle_hashes, bounds = shingles(
            WordBatch(batch["text"], ALPHANUMERIC_TRANSLATION), 5
        )
        minhashes = [
            np.minimum.reduceat(
                derive_hashes(shingle_hashes, np.array([seed])), bounds[:-1]
            )
            for seed in range(COPY_HASHES)
        ]
        return np.tile(batch["doc_id"].to_numpy(), COPY_HASHES), np.concatenate(
            minhashes
        ).view(np.int64)

    hashes = map_slices(examples, compute_minhashes, "doc_id bigint, hash bigint")
    first_occurrence_counts = (
        hashes.groupBy("hash")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    deduplicated_ids = materialize(
        first_occurrence_counts.filter(F.col("count") >= ORIGINAL_HASHES).select(
            "doc_id"
        )
    )
    return repartition_if_small(examples.join(F.broadcast(deduplicated_ids), "doc_id"))


def _count_terms(examples: DataFrame) -> tuple[DataFrame, BackgroundStats]:
    """Return each `term`'s document frequency in `toxic` and `clean` examples, and the background statistics."""

    def count_terms(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(batch["text"], ALPHANUMERIC_TRANSLATION)
        columns = []
        text_indices = words.texts_of_words()
        for word_indices, terms in _extract_terms(words, words.hashes()):
            encoded = pa.array(terms.view(np.int64)).dictionary_encode()
            pairs = unique_counts(
                encoded.indices.to_numpy().astype(np.int64) << 32
                | text_indices[word_indices]
            )[0]
            bounds = run_bounds(pairs >> 32)
            toxic = row_sums(batch["label"].to_numpy()[pairs & 0xFFFFFFFF], bounds)
            columns.append(
                [encoded.dictionary.to_numpy(), toxic, np.diff(bounds) - toxic]
            )
        return list(map(np.concatenate, zip(*columns)))

    partial_counts = map_slices(
        examples,
        count_terms,
        "term bigint, toxic int, clean int",
        limit=PIECE_SLICE_BYTES,
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)) for name in ("toxic", "clean")]
    counts = partial_counts.groupBy("term").agg(*sums).toDF("term", "toxic", "clean")
    counts, (term_count, toxic, clean) = materialize_with_metric(
        counts, F.array(F.count("*"), *sums)
    )
    return counts, BackgroundStats(term_count, (toxic + 1) / (toxic + clean + 2))


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 0.3,
    iterations: int = 30,
) -> np.ndarray:
    """Fit with Newton's method and an L2 penalty. One clean empty text is added, so a model with no examples rejects nothing."""
    features = np.vstack([features, np.eye(NUM_FEATURES)[-1]])
    labels = np.append(labels, 0)
    coefficients = np.zeros(NUM_FEATURES)
    for _ in range(iterations):
        probabilities = sigmoid(features @ coefficients)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(NUM_FEATURES)
        coefficients -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + l2_penalty * coefficients
        )
    return coefficients


def toxicity(spark: SparkSession, model: ToxicityModel, column: str = "text") -> Column:
    """Return a text column's toxicity score from 0 to 1. Null is treated as empty and scores like any short text with no terms."""
    broadcast_model = broadcast_with_code(spark, model)

    @F.arrow_udf("double")
    def score_restored(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.score(texts))

    return score_restored(sanitize_text(column))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the `doc_id` and toxicity `score` of every row, including duplicates."""
    texts = repartition_if_small(docs.select("doc_id", "text"))
    return texts.select("doc_id", toxicity(docs.sparkSession, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return repartition_if_small(docs).filter(
        toxicity(docs.sparkSession, model) < threshold
    )
