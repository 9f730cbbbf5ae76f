"""Count all n-grams of a corpus in Spark and build the tables needed for Kneser-Ney smoothing.

Smoothing needs the number of *distinct* words that precede and follow each lower-order n-gram. If no higher-order
n-gram were repeated, both would equal its raw count. Each order is therefore counted independently, from the highest
down, and passes on only the corrections for its repeated n-grams, which are few. No order needs a join. Unigrams do not
even need a scan of the text, because the vocabulary holds their raw counts.

Counts are pre-aggregated within each chunk of text and then partitioned by the hash of the whole n-gram, so frequent
words or phrases cannot skew a shard. They are shuffled as compressed blocks, a fraction of the size of Spark rows.

One block per (chunk, shard) pair would be quadratic in the corpus size, so each split produces at most about
``FAN_OUT`` blocks. Intermediate shuffle stages merge the blocks of a wide hash range and split them into narrower ones.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    expand_groups,
    hash_columns,
    sizes_to_offsets,
    is_run_start,
    sort_with_indices,
)
from tallyhouse.llm.hash_tables import HashTable, shard_ranges
from tallyhouse.llm.tasks import Columns, map_chunks, map_partitions, map_shards
from tallyhouse.llm.words import hash_words
from tallyhouse.runtime.scratch import materialize

BEGIN, END, UNKNOWN = 0, 1, 2

# Values stored per n-gram: its adjusted count; how often a token follows it; and the number of distinct tokens that
# follow it with an adjusted count of one, two, and three or more. The highest order stores only the first value.
COUNT = 0
FOLLOWERS = 1
FOLLOWER_KINDS = slice(2, 5)

CHUNK_BYTES = 3 * 2**20
FAN_OUT = 256

_SIGNS = np.array([[-1], [-1], [-1], [1], [1]])
_BLOCKS = "shard int, block binary"
_NO_BLOCKS = {"shard": [], "block": []}


class CountStats(NamedTuple):
    """The sum of a table's counts, and its counts of counts."""

    total: int
    ones: int
    twos: int
    threes: int
    fours: int
    larger: int


@dataclass(frozen=True)
class Tokens:
    """A batch of texts as a flat array of ``ids``. Each text has BEGIN markers, its words and an END marker.

    ``counts`` holds each word's frequency in the vocabulary's corpus, and is zero for the markers.
    """

    ids: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def ngrams(self, order: int) -> np.ndarray:
        """Return one column per token position, holding the ids of the n-gram that ends there."""
        return sliding_window_view(
            np.pad(self.ids, (order - 1, 0), constant_values=END), len(self.ids)
        )


def tokenize(texts: pa.Array, vocabulary: HashTable, num_begin_markers: int) -> Tokens:
    """Map words to their vocabulary ids, lowercasing ASCII letters first."""
    hashes, word_offsets = hash_words(texts, lower=True)
    word_counts, word_ids = vocabulary.look_up(hashes)
    offsets = sizes_to_offsets(np.diff(word_offsets) + num_begin_markers + 1)
    is_word = np.ones(offsets[-1], bool)
    # A text's BEGIN markers follow the previous text's END marker. For the first text, that wraps to the last token.
    is_word[offsets[:-1, None] + np.arange(-1, num_begin_markers)] = False
    ids = np.full(offsets[-1], BEGIN)
    counts = np.zeros(offsets[-1], np.int64)
    ids[is_word], counts[is_word] = UNKNOWN + word_ids, word_counts
    ids[offsets[1:] - 1] = END
    return Tokens(ids, counts, offsets)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each column of token ids."""
    return hash_columns(ngrams)


def _compress(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Encode records as a block: a header with each field's byte width, then each field's compressed byte planes.

    Records are sorted by their first field, which is delta-encoded.
    """
    records = records.take(sort_with_indices(records[0])[1], axis=1).astype("<u8")
    records[0, 1:] = np.diff(records[0])
    widths = [
        (max_value.bit_length() + 7) // 8
        for max_value in records.max(axis=1, initial=1).tolist()
    ]
    stream = compressor.compressobj()
    parts = [bytes([len(widths), *widths])]
    for field, width in zip(records.view(np.uint8), widths):
        for byte in range(width):
            parts += [
                stream.compress(field[byte::8].copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*parts, stream.flush()])


def _pack_blocks(records: np.ndarray, sorted_keys: np.ndarray, shards: int) -> Columns:
    """Split records (columns of unsigned integers, sorted by key) into one compressed block per shard."""
    compressor = zstandard.ZstdCompressor(level=1)
    ranges = dict(shard_ranges(sorted_keys, shards))
    return {
        "shard": list(ranges),
        "block": [_compress(records[:, part], compressor) for part in ranges.values()],
    }


def _initial_range_count(shards: int) -> int:
    """Return the number of hash ranges that counts are split into on the map side."""
    return min(shards, FAN_OUT)


def _unpack_blocks(blocks: pa.ChunkedArray) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    for block in (scalar.as_py() for scalar in blocks.drop_null()):
        widths = block[1 : 1 + block[0]]
        compressed = block[1 + block[0] :]
        planes = np.frombuffer(
            decompressor.decompressobj().decompress(compressed), np.uint8
        ).reshape(sum(widths), -1)
        records = np.zeros((len(widths), planes.shape[1]), "<u8")
        for plane, field, byte in zip(planes, *expand_groups(np.array(list(widths)))):
            records.view(np.uint8)[field, byte::8] = plane
        np.cumsum(records[0], out=records[0])
        yield records if records.max() >> 32 else records.astype(np.uint32)


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, in key order, and the sum of each key's values."""
    sorted_keys, sort_indices = sort_with_indices(keys)
    starts = np.flatnonzero(is_run_start(sorted_keys))
    return sort_indices.take(starts), np.add.reduceat(
        values.take(sort_indices, axis=-1), starts, axis=-1, dtype=np.int64
    )


def _count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the index of one occurrence of each, and their counts."""
    sorted_keys, sort_indices = sort_with_indices(keys)
    starts = np.flatnonzero(is_run_start(sorted_keys))
    return (
        sorted_keys.take(starts),
        sort_indices.take(starts),
        np.diff(starts, append=len(keys)),
    )


def _with_count_stats(corrections: Columns, counts: np.ndarray) -> Columns:
    """Append a row with the shard's :class:`CountStats` to the correction blocks for the next lower order."""
    stats = [counts.sum(), *np.bincount(counts.clip(max=5), minlength=6)[1:]]
    nulls = [None] * len(corrections["shard"])
    return {name: [*values, None] for name, values in corrections.items()} | {
        "tally": [*nulls, stats]
    }


def _merge_and_split_blocks(group: pa.Table, order: int, ranges: int) -> Columns:
    """Sum the blocks in one lane of a hash range and split them into narrower ranges. Order 0 means word hashes."""
    blocks = list(_unpack_blocks(group["block"]))
    packed = {"shard": [], "block": []}
    # Count blocks and correction blocks have different numbers of fields.
    for num_fields in sorted(set(map(len, blocks))):
        ids, values = np.split(
            np.hstack([block for block in blocks if len(block) == num_fields]),
            [max(order, 1)],
        )
        keys = hash_ngrams(ids) if order else ids[0].astype(np.uint64)
        indices, sums = _sum_by_key(keys, values)
        records = np.vstack([ids.take(indices, axis=1), sums.astype(np.uint64)])
        for name, column in _pack_blocks(records, keys[indices], ranges).items():
            packed[name] += column
    return packed | {"lane": [group["lane"][0].as_py()] * len(packed["shard"])}


def _shuffle_to_shards(blocks: DataFrame, shards: int, order: int) -> DataFrame:
    """Shuffle blocks in stages, from :func:`_initial_range_count` ranges until each block holds one shard's keys.

    Each range is salted into one lane per shard it covers, so an intermediate group is about the size of a shard. A
    partition always maps to one lane, so a retried task sends each group the same counts regardless of row order.
    """
    blocks = blocks.withColumn("lane", F.spark_partition_id())
    ranges = _initial_range_count(shards)
    while ranges < shards:
        salted = blocks.withColumn("lane", F.col("lane") % -(-shards // ranges))
        ranges = min(ranges * FAN_OUT, shards)
        blocks = map_shards(
            salted,
            partial(_merge_and_split_blocks, order=order, ranges=ranges),
            f"{_BLOCKS}, lane int",
            "lane",
        )
    return blocks.drop("lane")


def _reduce_shards(
    blocks: DataFrame, table: HashTable, store: Callable[..., Columns]
) -> tuple[DataFrame, CountStats]:
    """Write every shard of the table, including those with no blocks. Return the corrections and count statistics."""
    all_shards = blocks.sparkSession.range(table.shards).selectExpr(
        "int(id)", "binary(null)"
    )
    reduced = map_shards(
        blocks.union(all_shards),
        partial(store, table=table),
        f"{_BLOCKS}, tally array<long>",
    )
    reduced = materialize(reduced)
    stats = reduced.agg(
        *[F.sum(F.col("tally")[i]) for i in range(len(CountStats._fields))]
    ).first()
    return reduced.filter(F.isnotnull("shard")).drop("tally"), CountStats(*stats)


def _count_words(chunk: pa.RecordBatch, shards: int) -> Columns:
    hashes, _, counts = _count_by_key(hash_words(chunk["text"], lower=True)[0])
    return _pack_blocks(np.stack([hashes, counts.view(np.uint64)]), hashes, shards)


def _write_vocabulary_shard(shard: pa.Table, table: HashTable) -> Columns:
    shard_id = shard["shard"][0].as_py()
    hashes, counts = np.hstack(
        [np.empty((2, 0), np.uint64), *_unpack_blocks(shard["block"])]
    )
    indices, counts = _sum_by_key(hashes, counts)
    # Give frequent words small ids so that n-gram blocks compress well. Ids are interleaved across shards.
    word_ids = (
        np.argsort(np.argsort(-counts, kind="stable")) * table.shards + shard_id + 1
    )
    table.write_shard(shard_id, hashes[indices], np.stack([counts, word_ids]))
    return _with_count_stats(_NO_BLOCKS, counts)


def count_vocabulary(
    texts: DataFrame, shards: int, folder: str
) -> tuple[HashTable, CountStats]:
    """Build a table of each word's count and unique positive id, and return it with its count statistics."""
    table = HashTable(f"{folder}/words", shards, width=2)
    blocks = map_chunks(
        texts,
        partial(_count_words, shards=_initial_range_count(shards)),
        _BLOCKS,
        CHUNK_BYTES,
    )
    return (
        table,
        _reduce_shards(
            _shuffle_to_shards(blocks, shards, order=0), table, _write_vocabulary_shard
        )[1],
    )


def _count_ngrams(
    chunk: pa.RecordBatch, vocabulary: HashTable, order: int, shards: int
) -> Columns:
    ngrams = tokenize(chunk["text"], vocabulary, order).ngrams(order)
    valid_positions = np.flatnonzero((ngrams[:-1] != END).all(axis=0))
    keys, indices, counts = _count_by_key(hash_ngrams(ngrams).take(valid_positions))
    indices = valid_positions.take(indices)
    return _pack_blocks(
        np.stack([*(ids.take(indices) for ids in ngrams), counts]), keys, shards
    )


def _list_unigrams(
    batches: Iterator[pa.RecordBatch],
    vocabulary: HashTable,
    documents: int,
    shards: int,
) -> Iterator[Columns]:
    """Yield unigram blocks for the given vocabulary shards. Shard 0 also counts BEGIN and END once per document."""
    for shard in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        counts, word_ids = vocabulary.read_shard(shard)
        records = np.stack([UNKNOWN + word_ids, counts])
        if shard == 0 and documents:
            records = np.hstack([records, [[BEGIN, END], [documents, documents]]])
        keys = hash_ngrams(records[:1])
        sort_indices = np.argsort(keys)
        yield _pack_blocks(records[:, sort_indices], keys[sort_indices], shards)


def _compute_corrections(
    ngrams: np.ndarray, raw_counts: np.ndarray, adjusted_counts: np.ndarray, shards: int
) -> Columns:
    """Compute corrections to the values of the prefixes and suffixes of repeated n-grams.

    The last two rows are added to those values, and the others are subtracted.
    """
    prefixes = ngrams[:-1]
    suffixes = ngrams[1:]
    zeros = np.zeros_like(raw_counts)
    prefix_deltas = [
        zeros,
        raw_counts - adjusted_counts,
        raw_counts - (adjusted_counts == 1),
        adjusted_counts == 2,
        adjusted_counts > 2,
    ]
    # Only BEGIN can precede BEGIN, so n-grams that start with it keep their raw counts.
    suffix_deltas = [
        (raw_counts - 1) * (suffixes[0] != BEGIN),
        zeros,
        zeros,
        zeros,
        zeros,
    ]
    lower_ngrams = np.hstack([prefixes, suffixes]).astype(np.int64)
    keys = hash_ngrams(lower_ngrams)
    indices, deltas = _sum_by_key(keys, np.hstack([prefix_deltas, suffix_deltas]))
    return _pack_blocks(
        np.vstack([lower_ngrams.take(indices, axis=1), deltas]), keys[indices], shards
    )


def _write_ngram_shard(
    shard: pa.Table, table: HashTable, order: int, ranges: int
) -> Columns:
    blocks = list(_unpack_blocks(shard["block"]))
    count_records = np.hstack(
        [
            np.empty((order + 1, 0), np.uint32),
            *(block for block in blocks if len(block) == order + 1),
        ]
    )
    blocks = [records for records in blocks if len(records) > order + 1]
    keys = hash_ngrams(count_records[:order])
    indices, raw_counts = _sum_by_key(keys, count_records[order])
    keys = keys[indices]
    ngrams = count_records[:order].take(indices, axis=1)

    is_predicted = ngrams[-1] != BEGIN
    values = np.zeros((table.width, len(keys)), np.int64)
    values[COUNT] = raw_counts * is_predicted
    values[FOLLOWERS : FOLLOWERS + 2] = raw_counts * (ngrams[-1] != END)
    if blocks:
        correction_keys, deltas = np.split(np.hstack(blocks), [order])
        correction_keys = hash_ngrams(correction_keys)
        indices, deltas = _sum_by_key(correction_keys, deltas)
        values[:, np.searchsorted(keys, correction_keys[indices])] += deltas * _SIGNS
    table.write_shard(shard["shard"][0].as_py(), keys, values)

    adjusted_counts = values[COUNT]
    repeated = np.flatnonzero((raw_counts > 1) & is_predicted)
    corrections = _NO_BLOCKS
    if order > 1 and len(repeated):
        corrections = _compute_corrections(
            ngrams[:, repeated], raw_counts[repeated], adjusted_counts[repeated], ranges
        )
    return _with_count_stats(corrections, adjusted_counts)


def count_ngrams(
    texts: DataFrame, documents: int, vocabulary: HashTable, max_order: int, folder: str
) -> list[tuple[HashTable, CountStats]]:
    """Return the n-gram table and adjusted-count statistics for each order from 1 to ``max_order``.

    ``documents`` is the number of texts, and ``vocabulary`` must have been built from the same texts.
    """
    tables = []
    corrections = None
    shards = vocabulary.shards
    ranges = _initial_range_count(vocabulary.shards)
    for order in range(max_order, 0, -1):
        table = HashTable(
            f"{folder}/order-{order}",
            shards,
            width=1 if order == max_order else len(_SIGNS),
        )
        if order > 1:
            count_fn = partial(
                _count_ngrams, vocabulary=vocabulary, order=order, shards=ranges
            )
            blocks = map_chunks(texts, count_fn, _BLOCKS, CHUNK_BYTES)
        else:
            unigram_fn = partial(
                _list_unigrams,
                vocabulary=vocabulary,
                documents=documents,
                shards=ranges,
            )
            blocks = map_partitions(
                texts.sparkSession.range(shards), unigram_fn, _BLOCKS
            )
        blocks = _shuffle_to_shards(
            blocks if order == max_order else blocks.union(corrections), shards, order
        )
        corrections, stats = _reduce_shards(
            blocks, table, partial(_write_ngram_shard, order=order, ranges=ranges)
        )
        tables.append((table, stats))
    return tables[::-1]
