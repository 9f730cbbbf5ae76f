"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Two fingerprints that differ in at most ``d`` bits differ in at most ``d`` blocks, so they match on all other blocks.
Distinct fingerprints are bucketed by each such block combination, and candidate pairs are verified by Hamming distance.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.errors import SetupError
from tallyhouse.functions.literals import collection_literal
from tallyhouse.llm.arrays import sizes_to_offsets
from tallyhouse.llm.components import UnionFind, connected_components
from tallyhouse.llm.documents import (
    join_by_doc_key,
    skew_join,
    select_keyed_texts,
    restore_columns,
)
from tallyhouse.llm.storage import materialize_result
from tallyhouse.llm.tasks import Columns, map_partitions, build_text_udf_columns
from tallyhouse.llm.words import split_words
from tallyhouse.runtime.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_ALL_BITS = -1
_LANE_MASK = np.uint64(2**32 + 1)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = split_words(texts, lower=True)
    text_indices, starts = words.windows(shingle_words, keep_short=True)
    ends = np.minimum(starts + shingle_words, words.offsets[text_indices + 1])
    batches = (
        slice(offset, offset + _SHINGLE_BATCH_SIZE)
        for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE)
    )
    shingles = chain.from_iterable(
        words.phrases(starts[batch], ends[batch]) for batch in batches
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(starts)
    )

    shingle_counts = np.bincount(text_indices, minlength=len(texts))
    non_empty = np.flatnonzero(shingle_counts)
    shingle_offsets = sizes_to_offsets(shingle_counts)[non_empty]
    bit_counts = np.zeros((len(texts), 2, 32), np.int64)
    for bit in range(32):
        # Count this bit in both the low and high 32-bit lanes with a single 64-bit sum.
        sums = np.add.reduceat(hashes >> np.uint64(bit) & _LANE_MASK, shingle_offsets)
        bit_counts[non_empty, :, bit] = sums.astype("<u8").view("<u4").reshape(-1, 2)
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a long whose bits are those set in more than half of the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams, including duplicates. A text shorter than ``shingle_words`` forms a
    single shingle; a null text or one without words has fingerprint zero.
    """
    return docs.withColumns(
        build_text_udf_columns(
            docs,
            partial(_compute_fingerprints, shingle_words=shingle_words),
            "fingerprint long",
        )
    )


def build_block_masks(free_mask: int, max_distance: int) -> list[int]:
    """Split a signed mask's set bits into blocks and return a mask for each combination of ``max_distance`` blocks."""
    bits = [
        1 << pos if pos < 63 else -(1 << 63)
        for pos in range(64)
        if free_mask >> pos & 1
    ]
    n_blocks = min(2 * max_distance + 2, len(bits))
    blocks = [
        sum(bits[i * len(bits) // n_blocks : (i + 1) * len(bits) // n_blocks])
        for i in range(n_blocks)
    ]
    return [sum(combination) for combination in combinations(blocks, max_distance)]


def _buckets(fingerprints: DataFrame, max_distance: int, max_bucket: int) -> DataFrame:
    """Group fingerprints into buckets of at most ``max_bucket`` so that every near-duplicate pair shares a bucket.

    Members of a bucket match on all bits outside its ``free`` mask. An oversized bucket is therefore split by
    reapplying the pigeonhole principle to the free bits only, which preserves every pair.
    """
    pending, oversized_masks, buckets = (
        fingerprints.withColumn("free", F.lit(_ALL_BITS)),
        [_ALL_BITS],
        [],
    )
    while oversized_masks:
        submasks = {
            mask: build_block_masks(mask, max_distance) for mask in oversized_masks
        }
        submask_col = F.explode(
            collection_literal(submasks, "map<string, array<long>>")[
                F.col("free").cast("string")
            ]
        )
        keyed = pending.select("fingerprint", submask_col.alias("free"))
        keyed = (keyed.distinct() if buckets else keyed).withColumn(
            "blocks", F.expr("fingerprint & ~free")
        )
        bucket_sizes = materialize(
            keyed.groupBy("free", "blocks").count().filter(F.col("count") > 1)
        )
        candidates = materialize(keyed.join(bucket_sizes, ["free", "blocks"]))
        is_oversized = F.col("count") > max_bucket
        buckets.append(
            candidates.filter(~is_oversized)
            .groupBy("free", "blocks")
            .agg(F.collect_list("fingerprint"))
        )
        pending = candidates.filter(is_oversized)
        oversized_masks = [
            row.free
            for row in bucket_sizes.filter(is_oversized)
            .select("free")
            .distinct()
            .collect()
        ]
    return reduce(DataFrame.union, buckets).drop("free", "blocks").toDF("members")


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    """Check pairwise Hamming distances in each bucket and yield a spanning forest instead of every matching pair."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        nodes, node_indices = np.unique(members, return_inverse=True)
        bits = members.view(np.uint64)
        union_find = UnionFind(len(nodes))

        positions, offset = np.arange(len(members)), 1
        while len(positions := positions[positions + offset < bucket_ends[positions]]):
            matches = positions[
                np.bitwise_count(bits[positions] ^ bits[positions + offset])
                <= max_distance
            ]
            union_find.unite(node_indices[matches], node_indices[matches + offset])
            offset += 1
        roots = nodes[union_find.find(np.arange(len(nodes)))]
        yield {"node": nodes[nodes != roots], "target": roots[nodes != roots]}


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and ``leader`` (the smallest-id document in its component)."""
    if not 0 <= max_distance < 32 or max_bucket < 2**max_distance:
        raise SetupError(
            "max_distance must be from 0 to 31, and max_bucket at least 2 ** max_distance"
        )

    def compute_components() -> DataFrame:
        hashed = materialize(
            with_fingerprints(select_keyed_texts(docs), shingle_words).select(
                "doc", "fingerprint"
            )
        )
        min_doc = F.min_by("doc", F.struct(F.isnull("doc.doc_id"), "doc"))
        deduped = materialize(hashed.groupBy("fingerprint").agg(min_doc.alias("doc")))

        buckets = _buckets(deduped.select("fingerprint"), max_distance, max_bucket)
        edges = map_partitions(
            buckets,
            partial(_verify_candidates, max_distance=max_distance),
            "node long, target long",
        )
        roots = connected_components(edges).toDF("fingerprint", "root")

        components = deduped.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        components = materialize(components)
        canonical_docs = materialize(
            components.groupBy("root").agg(min_doc.alias("leader"))
        )
        assignments = materialize(
            skew_join(components, canonical_docs, "root").select(
                "fingerprint", "leader"
            )
        )
        return skew_join(hashed, assignments, "fingerprint")

    return materialize_result(docs.sparkSession, compute_components)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in the
    connected component. It is null only if every id in the component is null. Texts without words all have fingerprint
    zero and so share a component. ``max_bucket`` caps the size of a comparison bucket and does not affect the result.
    """
    groups = _assign_components(docs, shingle_words, max_distance, max_bucket)
    return groups.select(
        "doc.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 512,
) -> DataFrame:
    """Keep exactly one row with the smallest id per connected component, even if that id or row is duplicated."""
    canonical = (
        _assign_components(docs, shingle_words, max_distance, max_bucket)
        .filter("doc = leader")
        .select("doc")
    )
    return restore_columns(
        join_by_doc_key(docs, canonical.distinct(), "inner", once=True)
    )
