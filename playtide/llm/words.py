"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

import string

import numpy as np
import pyarrow as pa

from playtide.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    lengths_to_bounds,
    derive_hashes,
    mix64,
    repeat_row_indices,
    concat_ranges,
    row_sums,
)

SPACE, NEWLINE = b" \n"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes(
        SPACE if chr(code) in separators else code for code in range(256)
    ).lower()


# Split words on whitespace, or on any non-alphanumeric ASCII character.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def concat_texts(
    texts: pa.Array | pa.ChunkedArray, terminator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by `terminator`, and return the buffer and their byte offsets."""
    parts = text_bytes(texts)
    return terminator.join([*parts, b""]), lengths_to_bounds(
        [len(part) + len(terminator) for part in parts]
    )


def extend(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word. The empty n-gram hashes to 0."""
    return ngram_hashes * GOLDEN_RATIO_64 + word_hashes


class WordBatch:
    """The words of a batch of texts, stored as byte spans of `data`. Text i has the words `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes):
        self.original, self.text_bounds = concat_texts(texts, b"\n")
        # Pad the buffer so that an eight-byte read from the start of any word stays in bounds.
        self.data = self.original.translate(translation_table) + b" " * 8
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self.data, np.uint8) != SPACE, prepend=False)
        )
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def leading_bytes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        hashes = derive_hashes(
            self.leading_bytes(self.starts, self.lengths), self.lengths
        )
        long_words = np.flatnonzero(self.lengths > 8)
        tail_chunk_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_chunk_counts)
        offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tail_hashes = derive_hashes(
            self.leading_bytes(
                self.starts[word_indices] + offsets,
                self.lengths[word_indices] - offsets,
            ),
            -offsets,
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + row_sums(tail_hashes, lengths_to_bounds(tail_chunk_counts))
        )
        return hashes

    def spelled(self, word_indices: np.ndarray) -> pa.LargeBinaryArray:
        """Return the bytes of the words at the given indices."""
        boundaries = np.column_stack([self.starts, self.starts + self.lengths]).ravel()
        return to_binary_array(self.data, np.append(boundaries, len(self.data))).take(
            2 * word_indices
        )

    def texts_of_words(self) -> np.ndarray:
        return repeat_row_indices(self.counts)


def sliding_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of `size` words, ignoring text boundaries."""
    window_count = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:window_count]
    for offset in range(1, size):
        ngram_hashes = extend(ngram_hashes, hashes[offset : offset + window_count])
    return ngram_hashes


def shingles(words: WordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's `size`-word shingles, and their bounds. A shorter or empty text yields one shingle."""
    hashes = words.hashes()
    pad_counts = np.maximum(size - words.counts, 0)
    padded = (
        np.insert(hashes, np.repeat(words.bounds[:-1], pad_counts), 0)
        if pad_counts.any()
        else hashes
    )
    shingle_counts = words.counts + pad_counts - size + 1
    starts = concat_ranges(
        lengths_to_bounds(words.counts + pad_counts)[:-1], shingle_counts
    )
    return sliding_hashes(padded, size)[starts], lengths_to_bounds(shingle_counts)
