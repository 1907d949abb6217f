"""Document quality scoring with a linear-chain conditional random field (CRF) that labels lines good or bad.

The score of a label sequence sums the weighted features of each good line and its two neighbours,
plus a transition score for each adjacent pair with the same label. The forward-backward algorithm
gives each line's probability of being good, and document quality is their length-weighted mean.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    derive_hashes,
    flatten_list_array,
    repeat_row_indices,
    concat_ranges,
    row_sums,
    run_bounds,
    sigmoid,
)
from playtide.llm.documents import sample_labelled_docs, select_texts
from playtide.llm.tasks import Columns, map_slices
from playtide.llm.words import WHITESPACE_TRANSLATION, NEWLINE, WordBatch

# ASCII character classes. The fraction of a line in each class is a feature.
SENTENCE_MARKS = ".,;:'\"()-"
EMPHATIC_MARKS = "!?"
SYMBOLS = "".join(
    sorted(set(string.punctuation) - set(SENTENCE_MARKS + EMPHATIC_MARKS))
)
CHARACTER_SETS = (
    string.ascii_uppercase,
    string.digits,
    SENTENCE_MARKS,
    EMPHATIC_MARKS,
    SYMBOLS,
)

# Measures lie in [0, 1]. Each expands to one piecewise-linear feature per knot interval, so its effect can saturate.
NUM_MEASURES = len(CHARACTER_SETS) + 9
KNOTS = np.array([0, 0.03, 0.12, 0.4, 1], np.float32)
NUM_FEATURES = NUM_MEASURES * (len(KNOTS) - 1) + 1

TRAINING_CHAIN_LINES = 8
LINES_PER_MATMUL = 1 << 16


@dataclass(frozen=True)
class LineBatch:
    """Per-line measures for a batch of texts. Every text has at least one line, and lengths include the newline."""

    measures: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineBatch:
        words = WordBatch(texts, WHITESPACE_TRANSLATION)
        codes = np.frombuffer(words.original, np.uint8)
        line_bounds = np.concatenate([[0], np.flatnonzero(codes == NEWLINE) + 1])
        lengths = np.diff(line_bounds)
        bounds = np.searchsorted(line_bounds, words.text_bounds)
        char_masks = [
            np.frombuffer(words.original.translate(_build_indicator_table(chars)), bool)
            for chars in CHARACTER_SETS
        ]
        char_ratios = [
            np.diff(np.searchsorted(np.flatnonzero(mask), line_bounds)) / lengths
            for mask in char_masks
        ]
        starts_uppercase = char_masks[0][line_bounds[:-1]]
        ends_sentence = np.isin(codes[np.maximum(line_bounds[1:] - 2, 0)], list(b".!?"))
        log_length = np.minimum(np.log2(lengths) / 12, 1)
        measures = [
            *char_ratios,
            starts_uppercase,
            ends_sentence,
            log_length,
            *_compute_word_measures(words, line_bounds, bounds),
        ]
        return cls(np.column_stack(measures).astype(np.float32), lengths, bounds)


def _build_indicator_table(characters: str) -> bytes:
    return bytes(chr(code) in characters for code in range(256))


def _compute_word_measures(
    words: WordBatch, line_bounds: np.ndarray, text_bounds: np.ndarray
) -> list[np.ndarray]:
    """Compute the word-level measures for each line.

    These are the scaled mean word length; the fractions of single-byte, short, consecutively repeated
    and duplicate words; and whether the line is duplicated within its text.
    """
    bounds = np.searchsorted(words.starts, line_bounds)
    word_counts = np.diff(bounds)
    hashes = words.hashes()

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return row_sums(values, bounds, np.int64) / np.maximum(word_counts, 1)

    def equals_previous(values: np.ndarray) -> np.ndarray:
        return np.diff(values, prepend=values[:1] + 1) == 0

    line_word_keys = (
        repeat_row_indices(word_counts).astype(np.uint64) << 32 | hashes >> 32
    )
    line_hashes = derive_hashes(
        row_sums(hashes, bounds), repeat_row_indices(np.diff(text_bounds))
    )
    _, hash_indices, hash_counts = np.unique(
        line_hashes, return_inverse=True, return_counts=True
    )
    return [
        np.minimum(mean_per_line(words.lengths) / 20, 1),
        mean_per_line(words.lengths == 1),
        mean_per_line(words.lengths <= 3),
        mean_per_line(equals_previous(line_word_keys)),
        mean_per_line(equals_previous(np.sort(line_word_keys))),
        (hash_counts[hash_indices] > 1) & (word_counts > 0),
    ]


def _build_features(measures: np.ndarray) -> np.ndarray:
    ramps = np.clip((measures[:, :, None] - KNOTS[:-1]) / np.diff(KNOTS), 0, 1)
    return np.column_stack(
        [
            ramps.reshape(len(measures), NUM_FEATURES - 1),
            np.ones(len(measures), np.float32),
        ]
    )


def _neighbour_indices(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the previous, current and next index for each line, clamped to its chain's boundaries."""
    indices = np.arange(bounds[-1])
    lengths = np.diff(bounds)
    first = np.repeat(bounds[:-1], lengths)
    last = np.repeat(bounds[1:] - 1, lengths)
    return np.maximum(indices - 1, first), indices, np.minimum(indices + 1, last)


def forward_backward(
    emissions: np.ndarray, transition_weight: float, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's forward and backward log-odds of being good. Both include its own emission score.

    Chains are sorted by descending length and processed together, so each step is vectorised.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    first = bounds[:-1][longest_first]
    last = bounds[1:][longest_first] - 1
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=1))
    )
    forward = emissions.copy()
    backward = emissions.copy()
    for step, n_active in enumerate(active_counts.tolist(), start=1):
        for log_odds, indices, offset in (
            (forward, first[:n_active] + step, -1),
            (backward, last[:n_active] - step, 1),
        ):
            incoming = log_odds[indices + offset]
            log_odds[indices] += np.logaddexp(
                incoming + transition_weight, 0
            ) - np.logaddexp(incoming, transition_weight)
    return forward, backward


@dataclass(frozen=True)
class LineCrf:
    """A linear-chain CRF. `weights` has one row per feature and columns for the previous, current and next line."""

    weights: np.ndarray
    agreement: float

    def evidence(self, feature_scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each line's emission score for the good label, given `feature_scores = features @ weights`."""
        return sum(
            feature_scores[indices, column].astype(np.float64)
            for column, indices in enumerate(_neighbour_indices(bounds))
        )

    def marginals(self, lines: LineBatch) -> np.ndarray:
        """Return each line's marginal probability of being good."""
        chunks = np.array_split(
            lines.measures, len(lines.measures) // LINES_PER_MATMUL + 1
        )
        feature_scores = np.concatenate(
            [
                np.einsum("lf,fs->ls", _build_features(chunk), self.weights)
                for chunk in chunks
            ]
        )
        emissions = self.evidence(feature_scores, lines.bounds)
        forward, backward = forward_backward(emissions, self.agreement, lines.bounds)
        return sigmoid(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, is_good: np.ndarray, bounds: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of labelled chains and its gradient w.r.t. `weights` and `agreement`."""
        emissions = self.evidence(features @ self.weights, bounds)
        forward, backward = forward_backward(emissions, self.agreement, bounds)
        neighbours = _neighbour_indices(bounds)
        pair_ends = np.flatnonzero(neighbours[0] != neighbours[1])
        left = forward[pair_ends - 1]
        right = backward[pair_ends]
        same_label = is_good[pair_ends - 1] == is_good[pair_ends]
        log_partition = (
            np.logaddexp(left, self.agreement).sum()
            + np.logaddexp(forward[bounds[1:] - 1], 0).sum()
        )

        residuals = sigmoid(forward + backward - emissions) - is_good
        score_gradient = np.column_stack(
            [np.bincount(indices, residuals, len(is_good)) for indices in neighbours]
        )
        same_label_probs = sigmoid(
            self.agreement + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        gradient = np.append(
            features.T @ score_gradient, same_label_probs.sum() - same_label.sum()
        )
        return (
            log_partition
            - emissions[is_good].sum()
            - self.agreement * same_label.sum(),
            gradient,
        )

    @classmethod
    def fit(
        cls,
        measures: np.ndarray,
        is_good: np.ndarray,
        bounds: np.ndarray,
        l2_penalty: float,
    ) -> LineCrf:
        """Fit by maximum likelihood with an L2 penalty. All weights are 0 if there are no training lines."""
        features = _build_features(measures).astype(np.float64)

        def build_model(parameters: np.ndarray) -> LineCrf:
            return cls(parameters[:-1].reshape(NUM_FEATURES, 3), float(parameters[-1]))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(parameters).loss(features, is_good, bounds)
            return (
                loss + l2_penalty * parameters @ parameters / 2,
                gradient + l2_penalty * parameters,
            )

        return build_model(_minimize_lbfgs(objective, np.zeros(3 * NUM_FEATURES + 1)))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 80,
    history_size: int = 10,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective that returns (value, gradient)."""
    (value, gradient), history = objective(x), []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while -gradient @ direction > 1e-6 * max(value, 1):
            new_value, new_gradient = objective(x + direction)
            if new_value <= value + 1e-4 * gradient @ direction:
                break
            direction = direction / 2
        else:
            break
        history = [*history, (direction, new_gradient - gradient)][-history_size:]
        x = x + direction
        value = new_value
        gradient = new_gradient
    return x


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    max_lines: int = 100_000,
    l2_penalty: float = 1.0,
) -> LineCrf:
    """Fit a CRF on labels (`doc_id`, `label`; 1 is good), using at most `max_lines` lines of `max_examples` documents.

    Each line inherits its document's label. Examples are concatenated and split into short chains,
    so the model also sees label transitions within a chain. Null labels are ignored, and a model
    trained without labels scores everything 0.5.
    """

    def measure_lines(batch: pa.RecordBatch) -> Columns:
        lines = LineBatch.of(batch["text"])
        line_counts = np.diff(lines.bounds)
        line_measures = to_list_array(
            lines.measures.ravel(), NUM_MEASURES * np.arange(len(lines.measures) + 1)
        )
        return (
            *batch.select(["doc_id", "label"])
            .take(repeat_row_indices(line_counts))
            .columns,
            concat_ranges(0, line_counts),
            line_measures,
        )

    schema = "doc_id bigint, label int, line bigint, measures array<float>"
    lines_df = map_slices(
        sample_labelled_docs(docs, labels, max_examples), measure_lines, schema
    )
    sample = lines_df.orderBy(F.xxhash64("doc_id"), "line").limit(max_lines).toArrow()
    measures = flatten_list_array(sample["measures"])[0].reshape(-1, NUM_MEASURES)
    chain_bounds = (
        run_bounds(np.arange(len(measures)) // TRAINING_CHAIN_LINES)
        if len(measures)
        else lengths_to_bounds([])
    )
    return LineCrf.fit(
        measures, sample["label"].to_numpy() == 1, chain_bounds, l2_penalty
    )


def score_quality(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Return each row's `doc_id`, quality `score` in [0, 1] and `line_scores`, without deduplicating.

    Lines are split on line feeds and weighted by byte length. Null or empty text is scored as one empty line.
    """

    def score_lines(batch: pa.RecordBatch) -> Columns:
        lines = LineBatch.of(batch["text"])
        line_scores = model.marginals(lines)
        doc_scores = row_sums(line_scores * lines.lengths, lines.bounds) / row_sums(
            lines.lengths, lines.bounds
        )
        return (
            batch["doc_id"],
            np.clip(doc_scores, 0, 1),
            to_list_array(line_scores, lines.bounds),
        )

    return map_slices(
        select_texts(docs),
        score_lines,
        "doc_id bigint, score double, line_scores array<double>",
    )
