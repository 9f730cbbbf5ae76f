"""NumPy helpers for ragged arrays and 64-bit hashing."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of contiguous groups."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each group. Empty groups sum to zero."""
    return np.diff(sizes_to_offsets(values)[offsets])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to uniformly distributed uint64 values using the SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine(hashes: Iterable[np.ndarray]) -> np.ndarray:
    """Combine columns of hashes into one hash per row. The result depends on column order."""
    first, *rest = hashes
    combined = first.copy()
    for column in rest:
        combined *= _GOLDEN_GAMMA
        combined += column
    return mix64(combined)


def hash_columns(matrix: np.ndarray) -> np.ndarray:
    """Hash each column of an integer matrix by applying ``mix64`` to its dot product with odd pseudo-random weights."""
    sums = np.zeros(matrix.shape[1], np.uint64)
    for row, weight in zip(matrix, mix64(np.arange(len(matrix))) | np.uint64(1)):
        sums += np.multiply(row, weight, dtype=np.uint64, casting="unsafe")
    return mix64(sums)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative integers in ascending order and return the sorted values and their original indices.

    ``sort`` is several times faster than ``argsort``, so each index is packed into the low bits of its value. If that
    overwrites bits that affect the ordering, which is rare for hashes, a second sort corrects the order.
    """
    index_bits = len(values).bit_length()
    shift = min(index_bits, 64 - int(values.max(initial=0)).bit_length())
    mask = np.uint64(2**index_bits - 1)
    packed = np.left_shift(values, shift, dtype=np.uint64, casting="unsafe")
    packed &= ~mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= mask
    indices = packed.view(np.int64)
    sorted_values = values.take(indices)
    if shift < index_bits and (sorted_values[1:] < sorted_values[:-1]).any():
        indices = indices.take(np.argsort(sorted_values, kind="stable"))
        sorted_values = values.take(indices)
    return sorted_values, indices


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique values, the index of each one's first occurrence, and the inverse indices (codes)."""
    sorted_values, indices = sort_with_indices(values)
    is_first = is_run_start(sorted_values)
    codes = np.empty_like(indices)
    codes[indices] = np.cumsum(is_first) - 1
    run_starts = np.flatnonzero(is_first)
    return sorted_values.take(run_starts), indices.take(run_starts), codes


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes. The result is indexed by window start."""
    num_windows = max(len(hashes) - width + 1, 0)
    return combine(hashes[shift : shift + num_windows] for shift in range(width))


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """View consecutive slices of a buffer as an Arrow array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def binary_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets of the values within them."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_struct_lists(
    parent_indices: np.ndarray, size: int, **fields: np.ndarray | list
) -> pa.ListArray:
    """Group records into one list of structs for each of ``size`` parent rows. Input must be sorted by parent index."""
    records = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(parent_indices, minlength=size)).astype(np.int32),
        records,
    )
