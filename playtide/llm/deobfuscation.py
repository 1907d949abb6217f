"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each piece of text is expanded into a lattice of candidates,
and Viterbi decoding finds the path with the lowest combined cost under the channel model and a character
language model trained on the corpus. Costs are negative natural logarithms.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_bounds,
    concat_pieces,
    repeat_row_indices,
    row_sums,
)
from playtide.llm.documents import select_texts
from playtide.llm.tasks import slice_ranges
from playtide.llm.words import WHITESPACE_TRANSLATION, SPACE, WordBatch

# Candidate letters for each symbol, and the separators that may be inserted between letters.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SPACERS = " .-_*~/\N{ZERO WIDTH SPACE}\N{SOFT HYPHEN}"

# Channel costs: symbol substitution, inserted spacer, doubled letter, longer run and literal symbol.
SUBSTITUTION_COST = 3.0
SPACER_COST = 1.5
DOUBLING_COST = 5.0
STRETCHING_COST = 1.0
SYMBOL_COST = 4.0

CONTEXT_LENGTH = 4
WORD_START = " " * CONTEXT_LENGTH
SLOT_BITS = 22
SMOOTHING = 4.0
UNSEEN_CHARACTER_PROB = 1e-3

PIECE_SLICE_BYTES = 4 << 20
MAX_CACHE_SIZE = 300_000

# Punctuation to trim from a word, excluding symbols that may substitute for its first or last letter.
_LEADING_PUNCTUATION = (
    "".join(sorted(set(string.punctuation) - set("@$!|"))) + string.whitespace
)
_TRAILING_PUNCTUATION = (
    "".join(sorted(set(string.punctuation) - set("@$"))) + string.whitespace
)
_PLAIN_LETTERS_OR_RUN = re.compile(r"((?:([^\W\d_])(?!\2))+)|((.)\4*)", re.DOTALL)

LatticeSlot = list[tuple[str, float]]


class TextPieces:
    """Lowercased texts split before each word, except within a run of three or more single-character words.

    `distinct[choices[bounds[i]:bounds[i + 1]]]` concatenates to text i plus a newline. `cores` holds the
    distinct pieces with surrounding punctuation and whitespace trimmed.
    """

    def __init__(self, values: pa.Array):
        words = WordBatch(values, WHITESPACE_TRANSLATION)
        codes = np.frombuffer(words.original, np.uint8)
        short_idx = np.flatnonzero(words.lengths <= 2)
        first_byte = codes[words.starts[short_idx]]
        second_byte = codes[words.starts[short_idx] + 1]
        single_char_idx = short_idx[
            (words.lengths[short_idx] == 1)
            | (first_byte >= 0xC2)
            | np.isin(second_byte, list(b".,!?"))
        ]
        ends = words.starts[single_char_idx] + words.lengths[single_char_idx]
        is_adjacent = np.pad(
            (words.starts[single_char_idx[1:]] == ends[:-1] + 1)
            & (codes[ends[:-1]] == SPACE),
            1,
        )
        continuation_idx = single_char_idx[1:][
            is_adjacent[1:-1] & (is_adjacent[:-2] | is_adjacent[2:])
        ]

        piece_bounds = np.sort(
            np.concatenate(
                [np.delete(words.starts, continuation_idx), words.text_bounds]
            ),
            kind="stable",
        )
        dict_encoded = to_binary_array(
            words.original.lower(), piece_bounds
        ).dictionary_encode()
        self.choices = dict_encoded.indices.to_numpy()
        self.bounds = np.searchsorted(piece_bounds, words.text_bounds)
        self.distinct = pc.utf8_lower(dict_encoded.dictionary.cast(pa.large_string()))
        self.cores = pc.ascii_ltrim(
            pc.ascii_rtrim(self.distinct, _TRAILING_PUNCTUATION), _LEADING_PUNCTUATION
        )
        self.alphabetic = pc.utf8_is_alpha(self.cores).to_numpy(zero_copy_only=False)

    def with_run(self, length: int) -> np.ndarray:
        """Return a mask of the `cores` that contain at least `length` consecutive identical characters."""
        code_points, bounds = _to_code_points(self.cores, " ")
        repeats = np.all(
            [code_points == np.roll(code_points, -step) for step in range(1, length)],
            axis=0,
        )
        return row_sums(repeats & (code_points != SPACE), bounds, np.int64) > 0


def _to_code_points(words: pa.Array, suffix: str) -> tuple[np.ndarray, np.ndarray]:
    suffixed = pc.binary_join_element_wise(
        words, pa.scalar("", words.type), pa.scalar(suffix, words.type)
    )
    joined = concat_pieces(
        suffixed, np.arange(len(suffixed)), np.array([0, len(suffixed)])
    )[0].as_py()
    return np.frombuffer(joined.decode().encode("utf-32-le"), "<u4"), lengths_to_bounds(
        pc.utf8_length(suffixed).to_numpy()
    )


class CharacterModel:
    """An interpolated character 5-gram language model with counts stored in a fixed-size hash table.

    A space ends a word. Each context's total is stored as the count of that context followed by code point 0.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts

    def cost(self, context: str, character: str) -> float:
        """Return the negative log-probability of a character given the previous four."""
        probability = UNSEEN_CHARACTER_PROB
        ngram_hash = ord(character)
        context_hash = 0
        multiplier = int(GOLDEN_RATIO_64)
        mask = (1 << 64) - 1
        shift = 64 - SLOT_BITS
        for code in (1, *map(ord, reversed(context))):
            ngram_hash = (ngram_hash + code) * multiplier & mask
            context_hash = (context_hash + code) * multiplier & mask
            context_count = self.counts.item(context_hash >> shift)
            probability = (
                min(self.counts.item(ngram_hash >> shift), context_count)
                + SMOOTHING * probability
            ) / (context_count + SMOOTHING)
        return -math.log(probability)


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character model on the unobfuscated words. If there are none, all characters are equally likely."""

    def count_partition_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for row_slice in slice_ranges(batch["text"], PIECE_SLICE_BYTES):
                _count_ngrams(TextPieces(batch["text"][row_slice]), counts)
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "count": counts[slots]})

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_partition_ngrams, "slot bigint, count bigint")
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.float32)
    counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel(counts)


def _count_ngrams(pieces: TextPieces, counts: np.ndarray) -> None:
    is_clean = pieces.alphabetic & ~pieces.with_run(3)
    words = pieces.cores.filter(is_clean).dictionary_encode()
    word_counts = np.bincount(
        words.indices.to_numpy(), np.bincount(pieces.choices)[is_clean]
    ).astype(np.int64)
    code_points, bounds = _to_code_points(words.dictionary, WORD_START)
    # Indexing wraps around, so the padding after the last word is also the context of the first.
    positions = np.flatnonzero(
        (code_points != SPACE) | (np.roll(code_points, 1) != SPACE)
    )
    weights = word_counts[repeat_row_indices(np.diff(bounds))[positions]]
    hashes = np.stack(
        [code_points[positions].astype(np.uint64), np.zeros(len(positions), np.uint64)]
    )
    for distance in range(CONTEXT_LENGTH + 1):
        hashes += code_points[positions - distance] if distance else 1
        hashes *= GOLDEN_RATIO_64
        for slots in (hashes >> 64 - SLOT_BITS).view(np.int64):
            np.add.at(counts, slots, weights)


def build_lattice(text: str) -> list[LatticeSlot]:
    """Return the candidate decodings and their channel costs for each segment of a lowercase string."""
    return [
        [(letters, 0.0)] if letters else _candidate_decodings(run)
        for letters, _, run, _ in _PLAIN_LETTERS_OR_RUN.findall(text)
    ]


def _candidate_decodings(run: str) -> LatticeSlot:
    symbol, length = run[0], len(run)
    collapse_options = {1: [], 2: [(1, DOUBLING_COST)]}.get(
        length, [(1, STRETCHING_COST), (2, STRETCHING_COST)]
    )
    if symbol.isalpha():
        return [(run, 0.0)] + [
            (symbol * repeats, cost) for repeats, cost in collapse_options
        ]
    length_options = collapse_options + [(length, 0.0)] * (length <= 2)
    letters = LEETSPEAK.get(symbol, "")
    return (
        [(run, 0.0 if symbol in SPACERS else SYMBOL_COST)]
        + [("", SPACER_COST)] * (symbol in SPACERS)
        + [
            (letter * repeats, SUBSTITUTION_COST + cost)
            for letter in letters
            for repeats, cost in length_options
        ]
    )


class Deobfuscator:
    """Deobfuscates texts using a character model and caches recent results."""

    def __init__(self, model: CharacterModel):
        self.model = model
        self._costs: dict[str, float] = {}
        self._restored: dict[str, str] = {}

    def restore(self, values: pa.Array) -> pa.Array:
        """Lowercase and deobfuscate each text. Nulls are treated as empty.

        Decoding is skipped for alphabetic words with no consecutive repeated letters, whose lattice has
        a single path, and for pieces with no letters, which are assumed not to be obfuscated words.
        """
        pieces = TextPieces(values)
        needs_decoding = pa.array(~pieces.alphabetic | pieces.with_run(2))
        restored = [
            self._restore_piece(piece)
            for piece in pieces.distinct.filter(needs_decoding).to_numpy(False)
        ]
        distinct = pc.replace_with_mask(
            pieces.distinct, needs_decoding, pa.array(restored, pa.large_string())
        )
        return pc.binary_slice(
            concat_pieces(distinct, pieces.choices, pieces.bounds), 0, -1
        )

    def decode(self, lattice: list[LatticeSlot]) -> str:
        """Return the lowest-cost decoding. Viterbi keeps one path per context, so runtime is linear in lattice length."""
        paths = {WORD_START: (0.0, None)}
        for slot in (*lattice, [(" ", 0.0)]):
            next_paths = {}
            for context, (path_cost, backpointer) in paths.items():
                for candidate, channel_cost in slot:
                    next_context, lm_cost = self.spell(context, candidate)
                    total_cost = path_cost + channel_cost + lm_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (backpointer, candidate)
            paths = next_paths
        (backpointer, _), segments = paths[WORD_START][1], []
        while backpointer:
            backpointer, candidate = backpointer
            segments.append(candidate)
        return "".join(reversed(segments))

    def spell(self, context: str, candidate: str) -> tuple[str, float]:
        """Return the context after `candidate` and its language model cost. Any non-letter ends the word."""
        total_cost = 0.0
        for character in candidate:
            if not character.isalpha():
                if context == WORD_START:
                    continue
                character = " "
            ngram = context + character
            if (cost := self._costs.get(ngram)) is None:
                cost = self._costs[ngram] = self.model.cost(context, character)
            total_cost += cost
            context = WORD_START if character == " " else ngram[1:]
        return context, total_cost

    def _restore_piece(self, piece: str) -> str:
        if (restored := self._restored.get(piece)) is None:
            for cache in (self._restored, self._costs):
                if len(cache) > MAX_CACHE_SIZE:
                    cache.clear()
            trimmed = piece.rstrip(_TRAILING_PUNCTUATION).lstrip(_LEADING_PUNCTUATION)
            restored = (
                piece.replace(trimmed, self.decode(build_lattice(trimmed)), 1)
                if any(map(str.isalpha, trimmed))
                else piece
            )
            if len(piece) <= 64:
                self._restored[piece] = restored
        return restored
