"""Wavelet matrix (Information Systems 47, 2015): a self-indexed id sequence supporting access, rank and select."""

from __future__ import annotations

import numpy as np

from playtide.llm.arrays import lengths_to_bounds

# The rank directory stores one 32-bit count per 512-bit block, a space overhead of 1/16 per plane.
WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK


class BitPlane:
    """A bit vector with a directory of cumulative popcounts per block, for O(1) rank and O(log n) select."""

    def __init__(self, bits: bytes, directory: bytes):
        self.bits, self.directory = bits, directory
        self._blocks = np.frombuffer(bits, "<u8").reshape(-1, WORDS_PER_BLOCK)
        self._ones_before = np.frombuffer(directory, "<u4").astype(np.int64)
        self.ones = int(self._ones_before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little").tobytes()
        packed = packed.ljust((len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8, b"\0")
        popcounts = (
            np.bitwise_count(np.frombuffer(packed, "<u8"))
            .reshape(-1, WORDS_PER_BLOCK)
            .sum(axis=1, dtype=np.int64)
        )
        return cls(packed, lengths_to_bounds(popcounts).astype("<u4").tobytes())

    def unpacked(self, length: int) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.bits, np.uint8), count=length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.bits, np.uint8)[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_indices, bit_offsets = np.divmod(positions, BLOCK_BITS)
        widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(WORDS_PER_BLOCK), 0, 64
        ).astype(np.uint64)
        masks = (np.uint64(1) << widths) - np.uint64(1)
        return self._ones_before[block_indices] + np.bitwise_count(
            self._blocks[block_indices] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        prefix_counts = (
            self._ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block_indices = np.searchsorted(prefix_counts, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(block_indices, return_inverse=True)
        matches = np.flatnonzero(
            np.unpackbits(self._blocks[unique_blocks].view(np.uint8), bitorder="little")
            == bit
        )
        match_bounds = lengths_to_bounds(
            prefix_counts[unique_blocks + 1] - prefix_counts[unique_blocks]
        )
        return (
            block_indices * BLOCK_BITS
            + matches[match_bounds[inverse] + ranks - prefix_counts[block_indices]]
            % BLOCK_BITS
        )


class WaveletMatrix:
    """An id sequence stored as one plane per bit, least significant first.

    After each plane the ids are stably partitioned by that bit, zeros first. Equal ids therefore end up
    contiguous. Rank maps a position to the next plane, and select maps it back.
    """

    def __init__(self, length: int, planes: list[BitPlane]):
        self.length, self.planes = length, planes

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id), copy=False)
        planes = []
        for level in range(max_id.bit_length()):
            bits = ids & (1 << level) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(len(ids), planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.at(positions)
            ids |= bits << level
            positions = self._descend(plane, positions, bits)
        return ids

    def rank(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each id before its corresponding position."""
        occurrences = self._last_place(ids, positions) - self._last_place(
            ids, np.zeros_like(positions)
        )
        return np.where(ids >> len(self.planes) == 0, occurrences, 0)

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of a token id in ascending order."""
        if token >> len(self.planes):
            return np.zeros(0, np.int64)
        positions = np.arange(
            *self._last_place(np.array([token, token]), np.array([0, self.length]))
        )
        for level, plane in reversed(list(enumerate(self.planes))):
            bit = token >> level & 1
            positions = plane.select(bit, positions - bit * (self.length - plane.ones))
        return positions

    def all_ids(self) -> np.ndarray:
        """Decode the full sequence. Inverting the permutations is much faster than accessing every position."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for level, plane in reversed(list(enumerate(self.planes))):
            bits = plane.unpacked(self.length)
            zero_count = self.length - plane.ones
            partitioned_ids, ids = ids, np.empty_like(ids)
            ids[np.flatnonzero(~bits)] = partitioned_ids[:zero_count]
            ids[np.flatnonzero(bits)] = partitioned_ids[zero_count:] | (1 << level)
        return ids

    def _descend(
        self, plane: BitPlane, positions: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        ones_before = plane.rank(positions)
        return np.where(
            bits, self.length - plane.ones + ones_before, positions - ones_before
        )

    def _last_place(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, plane in enumerate(self.planes):
            positions = self._descend(plane, positions, ids >> level & 1)
        return positions
