"""A compressed FM-index (Ferragina and Manzini, 2000) with vectorized batch queries."""

import numpy as np

from tallyhouse.llm.arrays import factorize, sizes_to_offsets
from tallyhouse.llm.suffix_arrays import SuffixArray

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
_LEAF = 0


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        self.size = len(bits)
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words)).astype(
            np.min_scalar_type(-4 * len(padded))
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        return self._ones_before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 63)
        )


class WaveletTree:
    """A frequency-balanced wavelet tree that stores a sequence in space close to its entropy.

    Every symbol from zero to the maximum must occur in the sequence. Each node splits its symbol range into halves of
    similar total frequency, so frequent symbols have short paths. A node's id is the first symbol of its right half,
    and it stores one bit per occurrence indicating which half the symbol belongs to.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = sizes_to_offsets(np.bincount(sequence))
        alphabet_size = len(self.smaller) - 1
        node_offsets = np.zeros(alphabet_size, np.int64)
        self._depths = np.zeros(alphabet_size, np.uint8)
        # The children of node n are in slots 2n and 2n + 1. No node has id 0, so slot 0 holds the root.
        self._children = np.full(2 * max(alphabet_size, 1), _LEAF)

        low = np.array([0])
        high = np.array([alphabet_size])
        slots = np.array([0])
        levels, bit_offset = [np.empty(0, bool)], 0
        while (is_internal := high - low > 1).any():
            sizes = self.smaller[high] - self.smaller[low]
            sequence = sequence[np.repeat(is_internal, sizes)]
            low = low[is_internal]
            high = high[is_internal]
            slots = slots[is_internal]
            sizes = sizes[is_internal]

            nodes = np.searchsorted(self.smaller, self.smaller[low] + sizes // 2).clip(
                low + 1, high - 1
            )
            self._children[slots] = nodes
            node_offsets[nodes] = bit_offset + sizes_to_offsets(sizes)[:-1]
            goes_right = sequence >= np.repeat(nodes.astype(sequence.dtype), sizes)
            levels.append(goes_right)
            bit_offset += len(sequence)

            sequence = np.append(
                sequence.compress(~goes_right), sequence.compress(goes_right)
            )
            low = np.append(low, nodes)
            high = np.append(nodes, high)
            slots = np.append(2 * nodes, 2 * nodes + 1)
            self._depths[low] = len(levels) - 1
        self.bits = BitVector(np.concatenate(levels))

        # Per-slot offsets that map the rank of ones or zeros in a node to a position in the child's bits, or in a leaf.
        ones = self.bits.rank(node_offsets)
        self._shifts = (
            node_offsets[self._children[: 2 * alphabet_size]]
            - np.stack([node_offsets - ones, ones], axis=1).ravel()
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before each position in its column of ``positions``."""
        # Sort by leaf depth so that the queries still descending the tree always form a contiguous tail.
        depths = self._depths.take(symbols)
        order = np.argsort(depths, kind="stable")
        symbols = symbols.take(order)
        positions = positions.take(order, 1)
        nodes = np.full(len(order), self._children[0])
        for n_finished in np.cumsum(np.bincount(depths))[:-1].tolist():
            goes_right = symbols[n_finished:] >= nodes[n_finished:]
            active_positions = positions[:, n_finished:]
            slots = 2 * nodes[n_finished:] + goes_right
            ones = self.bits.rank(active_positions)
            active_positions -= 2 * ones
            active_positions *= ~goes_right
            active_positions += ones + self._shifts.take(slots)
            nodes[n_finished:] = self._children.take(slots)
        ranks = np.empty_like(positions)
        ranks[:, order] = positions
        return ranks


class FMIndex:
    """The Burrows-Wheeler transform of a text, stored in a wavelet tree without the text or its suffix array.

    The text must contain every symbol from 1 to its maximum; 0 is reserved for the end-of-text sentinel.
    """

    def __init__(self, text: np.ndarray):
        terminated_text = np.append(text, 0).astype(np.int32)
        self._size = len(terminated_text)
        self.transform = WaveletTree(
            terminated_text[SuffixArray(terminated_text).order - 1]
        )

    def extend_left(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Run one backward search step, returning each pattern's suffix array interval after prepending its symbol."""
        return self.transform.smaller[symbols] + self.transform.rank(symbols, intervals)

    def matching_statistics(
        self,
        stream: np.ndarray,
        ends: np.ndarray,
        max_length: int | np.ndarray,
        min_count: int = 1,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match of up to ``max_length`` symbols that ends at each position in ``ends``.

        A match is a substring of the stream that occurs at least ``min_count`` times in the text. Returns its length
        and the first row of its suffix array interval. Two matches of the same length share that row if and only if
        they are equal. Queries with the same interval and next symbol are deduplicated at each step.
        """
        lengths, first_rows = np.zeros((2, len(ends)), np.int64)
        queries = np.arange(len(ends))
        intervals = np.repeat([[0], [self._size]], len(ends), axis=1)
        max_lengths = np.broadcast_to(max_length, len(ends))
        for length in range(1, max_lengths.max(initial=0) + 1):
            positions = ends[queries] - length
            symbols = stream[positions]
            _, unique_indices, inverse = factorize(
                intervals[0] * len(self.transform.smaller) + symbols
            )
            intervals = self.extend_left(
                symbols[unique_indices], intervals.take(unique_indices, 1)
            ).take(inverse, 1)
            in_bounds = (positions >= 0) & (max_lengths[queries] >= length)
            matched = np.flatnonzero(
                (intervals[1] - intervals[0] >= min_count) & in_bounds
            )
            queries = queries[matched]
            intervals = intervals.take(matched, 1)
            lengths[queries], first_rows[queries] = length, intervals[0]
        return lengths, first_rows
