"""An n-gram language model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history of fewer than n tokens, and each arc is an observed n-gram. A token with no
matching arc backs off along failure arcs to shorter histories until one matches; the root has an arc
for every token. Weights are base-10 logarithms.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

ROOT = 0
END_TOKEN = 0
LANE_TOKENS = 64


@dataclass(frozen=True)
class Smoothing:
    """Interpolated smoothing: a history with count c gives `strength * c ** growth` pseudo-counts to the lower order.

    This is Witten-Bell smoothing with the number of distinct continuations estimated from c by Heaps' law.
    It needs only raw counts, so the continuations of a frequent word are never collected in a single task.
    """

    strength: float = 8.0
    growth: float = 0.6

    def backoff_share(self, history_counts: np.ndarray) -> np.ndarray:
        pseudo_counts = self.strength * np.maximum(history_counts, 1) ** self.growth
        return pseudo_counts / (history_counts + pseudo_counts)


@dataclass(frozen=True)
class NgramTable:
    """The distinct n-grams of a single order n > 1. `histories` and `suffixes` index into the (n - 1)-grams."""

    counts: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray
    last_tokens: np.ndarray


class BackoffAutomaton:
    """A backoff automaton over 0-based token ids. Token 0 ends a text and is the initial history of the next."""

    def __init__(
        self,
        token_counts: np.ndarray,
        token_probabilities: np.ndarray,
        ngram_tables: Iterable[NgramTable],
        smoothing: Smoothing,
    ):
        self.tokens, self.order = len(token_counts), 1
        counts = token_counts
        probabilities = token_probabilities
        first_state = 1
        labels = [np.arange(self.tokens)]
        targets = [1 + np.arange(self.tokens)]
        weights = [np.log10(probabilities)]
        failures = [np.full(1 + self.tokens, ROOT)]
        failure_weights = [np.zeros(1)]
        for ngrams in ngram_tables:
            backoff = smoothing.backoff_share(counts)
            observed = np.flatnonzero(ngrams.counts)
            discounted = ((1 - backoff) / np.maximum(counts, 1))[
                ngrams.histories
            ] * ngrams.counts
            probabilities = (
                discounted + backoff[ngrams.histories] * probabilities[ngrams.suffixes]
            )
            failure_weights.append(np.log10(backoff))
            failures.append(first_state + ngrams.suffixes)
            labels.append(
                ((first_state + ngrams.histories) * self.tokens + ngrams.last_tokens)[
                    observed
                ]
            )
            weights.append(np.log10(probabilities[observed]))
            first_state += len(counts)
            targets.append(first_state + observed)
            counts, self.order = ngrams.counts, self.order + 1
        self.failures = np.concatenate(failures)
        self.failure_weights = np.concatenate(failure_weights)
        # Highest-order n-grams are never histories, so their arcs target their suffix states.
        targets[-1] = self.failures[targets[-1]]
        self.start = targets[0][END_TOKEN]

        labels = np.concatenate(labels)
        sort_order = np.argsort(labels)
        self.labels = labels[sort_order]
        self.weights = np.concatenate(weights)[sort_order]
        self.targets = np.concatenate(targets)[sort_order]

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one token, returning the next states and the total weights of the arcs taken."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arc_keys = states[pending] * self.tokens + tokens[pending]
            # Search in ascending order for CPU cache locality.
            sort_order = np.argsort(arc_keys)
            pending = pending[sort_order]
            arc_keys = arc_keys[sort_order]
            arcs = np.searchsorted(self.labels, arc_keys).clip(max=len(self.labels) - 1)
            found = self.labels[arcs] == arc_keys
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failures[states[pending]]
        return np.where(tokens == END_TOKEN, self.start, states), weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token in concatenated texts, using one left-to-right pass.

        Tokens are split into lanes that advance in lockstep. A state depends only on the last n - 1 tokens,
        so warming up a lane on those tokens reproduces the final state of the previous lane.
        """
        n_warmup = self.order - 1
        n_lanes = -(-len(tokens) // LANE_TOKENS)
        padded = np.pad(
            tokens,
            (n_warmup, n_lanes * LANE_TOKENS - len(tokens)),
            constant_values=END_TOKEN,
        )
        states = np.full(n_lanes, self.start)
        weights = np.empty((n_warmup + LANE_TOKENS, n_lanes))
        for position in range(n_warmup + LANE_TOKENS):
            states, weights[position] = self.step(
                states, padded[position::LANE_TOKENS][:n_lanes]
            )
        return weights[n_warmup:].T.ravel()[: len(tokens)]
