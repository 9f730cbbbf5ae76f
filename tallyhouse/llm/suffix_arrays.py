"""Suffix array construction by prefix doubling (Manber and Myers, 1993), with LCP arrays and maximal repeats."""

import numpy as np

from tallyhouse.llm.arrays import is_run_start

_COMPARISON_BATCH_SIZE = 2**18


class SuffixArray:
    """Suffix array of an integer sequence, stored in ``order``. A suffix sorts before any suffix it is a prefix of."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self._symbols = symbols
        self.order = np.argsort(symbols)

        # Suffixes are ranked by their first ``prefix_len`` symbols. The empty suffix has rank 0.
        ranks = np.zeros(size + 1, np.int32)
        prefix_len = 1
        rows = np.arange(size, dtype=np.int32)
        keys = symbols[self.order]
        while len(rows):
            is_group_start = is_run_start(keys)
            ranks[self.order[rows]] = np.maximum.accumulate(rows * is_group_start) + 1
            rows = rows[~(is_group_start & np.append(is_group_start[1:], True))]
            tied = self.order[rows].astype(np.int32)
            keys = ranks[tied].astype(np.int64) << 32
            keys |= ranks[np.minimum(tied, size - prefix_len) + prefix_len]
            sort_order = np.argsort(keys)
            self.order[rows], keys, prefix_len = (
                tied[sort_order],
                keys[sort_order],
                min(2 * prefix_len, size),
            )

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of distinct suffixes, doubling the lookahead within a memory limit."""
        size = len(self._symbols)
        lengths = np.zeros(len(left), np.int64)
        pairs, width = np.arange(len(left)), 1
        while len(pairs):
            left_pos, right_pos = (
                (starts[pairs] + lengths[pairs])[:, None] + np.arange(width)
                for starts in (left, right)
            )
            is_equal = self._symbols.take(left_pos, mode="clip") == self._symbols.take(
                right_pos, mode="clip"
            )
            n_matched = np.logical_and.accumulate(
                is_equal & (left_pos < size) & (right_pos < size), axis=1
            ).sum(axis=1)
            lengths[pairs] += n_matched
            pairs = pairs[n_matched == width]
            width = max(min(2 * width, _COMPARISON_BATCH_SIZE // max(len(pairs), 1)), 1)
        return lengths

    def common_prefixes(self) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each sorted suffix and the next, using linear space.

        If two adjacent suffixes are preceded by the same symbol, their common prefix ends at the same position as
        that of the suffixes starting one symbol earlier. Only the remaining (irreducible) pairs are compared, which
        takes O(n log n) symbol comparisons (Kärkkäinen, Manzini and Puglisi, 2009).
        """
        left = self.order[:-1]
        right = self.order[1:]
        preceding = self._symbols[self.order - 1]
        irreducible = np.flatnonzero(
            (preceding[:-1] != preceding[1:]) | (left == 0) | (right == 0)
        )
        ends = np.zeros(len(self.order), np.int64)
        ends[right[irreducible]] = right[irreducible] + self._compare(
            left[irreducible], right[irreducible]
        )
        return np.maximum.accumulate(ends, out=ends)[right] - right

    def maximal_repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of every repeat occurrence that is not contained in a longer repeat.

        The innermost LCP interval containing a suffix gives the longest repeat starting there, and its depth is the
        larger of the suffix's two adjacent LCP values. That repeat cannot be extended to the right, and it can be
        extended to the left if and only if a longer repeat starts one position earlier.
        """
        lcp = np.zeros(len(self.order) + 1, np.int64)
        lcp[1:-1] = self.common_prefixes()
        repeat_lengths = np.empty(len(self.order), np.int64)
        repeat_lengths[self.order] = np.maximum(lcp[:-1], lcp[1:])
        starts = np.flatnonzero(
            (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
        )
        return starts, repeat_lengths[starts]
