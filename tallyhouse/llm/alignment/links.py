"""Align the tokens of A and B using products of sparse incidence matrices.

With one row per token and one column per byte, A times the transpose of B counts the bytes that two tokens share:
the *overlap links*. These connect tokens into *groups*, which end wherever both sides have a token boundary. The
same product over the id-by-group incidence matrices counts the *shared-group links* between two ids.
"""

from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

from tallyhouse.llm.alignment.sparse import SparseRows
from tallyhouse.llm.alignment.tokens import Tokens
from tallyhouse.llm.arrays import (
    binary_array,
    binary_buffers,
    sizes_to_offsets,
    is_run_start,
)

# The incidence matrices have one entry per byte, so they are built in chunks of this many A tokens.
_TOKENS_PER_CHUNK = 2**13

# The text index, token id and group index are packed into one 64-bit key.
_ID_BITS, _GROUP_BITS = 20, 28

# The separator after a formatted id: within a side, between sides, between groups, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")


@dataclass(frozen=True)
class LinkedIds:
    """Each text's distinct id pairs that share a group, with the number of ``links`` between their tokens."""

    offsets: np.ndarray
    ids_a: np.ndarray
    ids_b: np.ndarray
    links: np.ndarray


@lru_cache(maxsize=1)
def _build_id_strings(ids: int) -> pa.LargeBinaryArray:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(ids)
            for separator in _SEPARATORS
        ],
        pa.large_binary(),
    )


@dataclass(frozen=True)
class Alignment:
    """Two tokenizations of the same batch of texts. Token and group indices run across the whole batch."""

    a: Tokens
    b: Tokens

    def overlaps(self) -> SparseRows:
        """Return the number of bytes shared by each A token (row) and each B token (column)."""
        bounds_a = sizes_to_offsets(self.a.sizes)
        bounds_b = sizes_to_offsets(self.b.sizes)
        blocks = []
        for chunk_start in range(0, len(self.a.ids), _TOKENS_PER_CHUNK):
            chunk_bounds = bounds_a[chunk_start : chunk_start + _TOKENS_PER_CHUNK + 1]
            start_byte = chunk_bounds[0]
            end_byte = chunk_bounds[-1]
            start_b = np.searchsorted(bounds_b, start_byte, side="right") - 1
            end_b = np.searchsorted(bounds_b, end_byte)
            incidence_b = SparseRows.of_ranges(
                bounds_b[start_b : end_b + 1].clip(start_byte, end_byte) - start_byte
            )
            block = (
                SparseRows.of_ranges(chunk_bounds - start_byte)
                @ incidence_b.transposed()
            )
            blocks.append(replace(block, columns=block.columns + start_b))
        return SparseRows.stacked(blocks)

    @cached_property
    def group_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """For each side, the index of each group's first token, followed by the total token count.

        An A token starts a new group unless it overlaps a B token that the previous A token also overlaps.
        """
        overlaps = self.overlaps()
        first_b = overlaps.columns[overlaps.offsets[:-1]]
        last_b = overlaps.columns[overlaps.offsets[1:] - 1]
        group_starts = np.flatnonzero(first_b != np.append(-1, last_b)[:-1])
        return np.append(group_starts, len(self.a.ids)), np.append(
            first_b[group_starts], len(self.b.ids)
        )

    @property
    def group_offsets(self) -> np.ndarray:
        """The index of each text's first group, followed by the total group count."""
        return np.searchsorted(self.group_bounds[0], self.a.offsets)

    def _groups(self) -> list[np.ndarray]:
        """Return the group index of each token, for each side."""
        return [SparseRows.of_ranges(bounds).rows() for bounds in self.group_bounds]

    def linked_ids(self) -> LinkedIds:
        """Count the shared-group links per text and id pair.

        Identical tokens in a group are aggregated before the multiplication. The cost of a long span with no common
        token boundary therefore depends on its few distinct ids, even though its link count is quadratic in its length.
        """
        groups_a, groups_b = self._groups()
        packed_keys = np.sort(
            (self.a.owners() << _ID_BITS | self.a.ids) << _GROUP_BITS | groups_a
        )
        is_row_start = is_run_start(packed_keys >> _GROUP_BITS)
        text_indices, ids_a = np.divmod(
            packed_keys[is_row_start] >> _GROUP_BITS, 2**_ID_BITS
        )
        id_group_counts = SparseRows.of_occurrences(
            np.cumsum(is_row_start) - 1,
            packed_keys & 2**_GROUP_BITS - 1,
            len(text_indices),
        )
        links = id_group_counts @ SparseRows.of_occurrences(
            groups_b, self.b.ids, len(self.group_bounds[1]) - 1
        )
        offsets = links.offsets[
            np.searchsorted(text_indices, np.arange(len(self.a.offsets)))
        ]
        return LinkedIds(offsets, ids_a[links.rows()], links.columns, links.values)

    def listings(self, ids: int) -> pa.LargeStringArray:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``. ``ids`` is the exclusive upper bound on token ids."""
        (bounds_a, bounds_b), (groups_a, groups_b) = self.group_bounds, self._groups()
        string_indices = np.empty(len(groups_a) + len(groups_b), np.int32)
        string_indices[np.arange(len(groups_a)) + bounds_b[groups_a]] = self.a.ids
        string_indices[np.arange(len(groups_b)) + bounds_a[groups_b + 1]] = self.b.ids
        string_indices *= len(_SEPARATORS)
        text_offsets = self.a.offsets + self.b.offsets
        string_indices[bounds_a[1:] + bounds_b[:-1] - 1] |= _SEPARATORS.index("|")
        string_indices[bounds_a[1:] + bounds_b[1:] - 1] |= _SEPARATORS.index(";")
        string_indices[text_offsets[text_offsets > 0] - 1] |= _SEPARATORS.index("")
        data, byte_offsets = binary_buffers(_build_id_strings(ids).take(string_indices))
        return binary_array(data, byte_offsets[text_offsets]).view(pa.large_string())
