"""Read-only tables that map 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

A table is range-partitioned by hash into shards. Each shard is one file containing a header, the sorted keys, a
directory with the start offset of each bucket of keys, and the dictionary-encoded values: the distinct value rows,
followed by one code per key in the smallest integer type that fits.
"""

from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    factorize,
    hash_columns,
    sizes_to_offsets,
    is_run_start,
)
from tallyhouse.llm.storage import memory_map_file, write_file_atomically

_HEADER_BYTES = 64

_KEYS_PER_RANGE = 8

# Linux limits a process to about 65,000 memory mappings.
_MAX_MAPPED_SHARDS = 30_000


def shard_ranges(sorted_keys: np.ndarray, shards: int) -> list[tuple[int, slice]]:
    """Return a (shard id, slice of ``sorted_keys``) pair for each shard that any of the keys belongs to."""
    shard_ids = (sorted_keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    starts = np.flatnonzero(is_run_start(shard_ids)).tolist()
    return list(
        zip(
            shard_ids[starts].tolist(),
            map(slice, starts, [*starts[1:], len(shard_ids)]),
        )
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)).newbyteorder("<"))


class _Shard(NamedTuple):
    """A memory-mapped shard. Each bucket spans ``range_bits`` hash bits and takes ``steps`` binary search steps."""

    keys: np.ndarray
    directory: np.ndarray
    values: np.ndarray
    codes: np.ndarray
    range_bits: int
    steps: int

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return each key's only candidate position. Searching the whole shard would miss the cache at most steps."""
        buckets = np.minimum(
            (query_keys - self.keys[0]) >> self.range_bits, len(self.directory) - 1
        )
        positions = self.directory.take(buckets.view(np.int64)).astype(np.int64)
        for step in reversed(range(self.steps)):
            positions += (
                self.keys.take(positions + (2**step - 1), mode="clip") < query_keys
            ) * 2**step
        return np.minimum(positions, len(self.keys) - 1)

    def look_up(self, query_keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros((len(self.values), len(query_keys)), np.uint8)
        positions = self.find(query_keys)
        return self.values.take(self.codes.take(positions), 1) * (
            self.keys.take(positions) == query_keys
        )


def _build_directory(sorted_keys: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Compute the ``directory``, ``range_bits`` and ``steps`` of a :class:`_Shard`."""
    deltas = sorted_keys - sorted_keys[:1]
    mean_gap = int(deltas.max(initial=0)) // max(len(deltas), 1)
    range_bits = min((mean_gap * _KEYS_PER_RANGE).bit_length(), 63)
    bucket_sizes = np.bincount((deltas >> range_bits).view(np.int64))
    # Pad to an even number of entries so that the arrays after the directory stay aligned.
    bucket_starts = sizes_to_offsets(bucket_sizes)[
        : len(bucket_sizes) + len(bucket_sizes) % 2
    ]
    return (
        bucket_starts.astype("<u4"),
        range_bits,
        int(bucket_sizes.max(initial=1) - 1).bit_length(),
    )


@lru_cache(maxsize=_MAX_MAPPED_SHARDS)
def _mmap_shard(location: str) -> _Shard:
    buffer, sections = memory_map_file(location), []
    n_keys, n_buckets, width, n_distinct, value_bytes, code_bytes, *search_params = (
        np.frombuffer(buffer, "<i8", 8).tolist()
    )
    for count, item_bytes in (
        (n_keys, 8),
        (n_buckets, 4),
        (width * n_distinct, value_bytes),
        (n_keys, code_bytes),
    ):
        offset = _HEADER_BYTES + sum(section.nbytes for section in sections)
        sections.append(np.frombuffer(buffer, f"<u{item_bytes}", count, offset))
    keys, directory, values, codes = sections
    return _Shard(
        keys, directory, values.reshape(width, n_distinct), codes, *search_params
    )


@dataclass(frozen=True)
class HashTable:
    """A sharded table with ``width`` values per key. ``folder`` holds one file per shard, including empty shards."""

    folder: str
    shards: int
    width: int

    def _location(self, shard_id: int) -> str:
        return f"{self.folder}/{shard_id:08d}.hashes"

    def write_shard(
        self, shard_id: int, sorted_keys: np.ndarray, values: np.ndarray
    ) -> None:
        """Write a shard. Keys must be unique, and ``values`` must hold one column of non-negative values per key."""
        _, unique_indices, codes = factorize(
            hash_columns(values) if self.width > 1 else values[0]
        )
        values = _downcast(values[:, unique_indices])
        codes = _downcast(codes)
        directory, *search_params = _build_directory(sorted_keys)
        header = [
            len(sorted_keys),
            len(directory),
            *values.shape,
            values.itemsize,
            codes.itemsize,
            *search_params,
        ]
        sections = (
            np.array(header, "<i8"),
            sorted_keys.astype("<u8", copy=False),
            directory,
            values,
            codes,
        )
        write_file_atomically(
            self._location(shard_id), (section.tobytes() for section in sections)
        )

    def read_shard(self, shard_id: int) -> np.ndarray:
        """Return a shard's decoded values, with one column per key."""
        shard = _mmap_shard(self._location(shard_id))
        return shard.values[:, shard.codes].astype(np.int64)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of values per key, with zeros for missing keys."""
        values, inverse = self.look_up_distinct(keys)
        return values.take(inverse, axis=1).astype(np.int64)

    def look_up_distinct(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one column of downcast unsigned values per distinct key, and the column index of each input key."""
        unique_keys, _, inverse = factorize(keys)
        ranges = shard_ranges(unique_keys, self.shards)
        results = [
            _mmap_shard(self._location(shard_id)).look_up(unique_keys[key_slice])
            for shard_id, key_slice in ranges
        ]
        return np.hstack([np.empty((self.width, 0), np.uint8), *results]), inverse
