"""Align a corpus, count the linked token id pairs, and score each document's links against those counts.

Texts are encoded once. Only the counts per id pair are shuffled, never the texts or their links. The number of pairs
is bounded by the two vocabulary sizes, regardless of corpus size. The counts are stored as sorted arrays in shared
storage and memory-mapped by the workers, so they are never collected to the driver or loaded onto a heap.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.alignment.links import Alignment
from tallyhouse.llm.alignment.tokens import TokenizerPair, encoder_of
from tallyhouse.llm.arrays import group_sums, mix64
from tallyhouse.llm.documents import select_keyed_texts
from tallyhouse.llm.hash_tables import HashTable
from tallyhouse.llm.lookup_tables import Entries, write_hash_table
from tallyhouse.llm.storage import materialize_result
from tallyhouse.llm.tasks import Columns, iter_chunk_slices, map_chunks, map_partitions
from tallyhouse.llm.token_cache import CHUNK_BYTES
from tallyhouse.runtime.scratch import materialize

_ID_BYTES_PER_CHUNK = 2**17
_ALIGNMENT_SCORE_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _encode(chunk: pa.RecordBatch, pair: TokenizerPair) -> Columns:
    ids_a, ids_b = encoder_of(pair).encode(chunk["text"])
    return {"doc_id": chunk["doc_id"], "ids_a": ids_a, "ids_b": ids_b}


def encode_documents(docs_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Encode each row as ``doc_id``, ``ids_a`` and ``ids_b``, materialized to shared storage for the downstream steps.

    A text yields no tokens if it is null or empty, or if either tokenization does not decode to exactly a space plus
    the text. Special token strings are encoded as plain text. Each row is a separate document, regardless of its id
    and even if it is a duplicate. Other columns are dropped.
    """
    texts_df = select_keyed_texts(docs_df).select("doc.doc_id", "text")
    schema = "doc_id long, ids_a binary, ids_b binary"
    return materialize(
        map_chunks(texts_df, partial(_encode, pair=pair), schema, CHUNK_BYTES)
    )


def _map_alignments(
    encoded_df: DataFrame,
    pair: TokenizerPair,
    func: Callable[[pa.Array, Alignment], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the document ids and alignment of each chunk, and return the resulting rows."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocab_a = encoder_of(pair).a
        vocab_b = encoder_of(pair).b
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in iter_chunk_slices(batch["ids_a"], _ID_BYTES_PER_CHUNK)
            ):
                yield func(
                    chunk["doc_id"],
                    Alignment(
                        vocab_a.unpack(chunk["ids_a"]), vocab_b.unpack(chunk["ids_b"])
                    ),
                )

    return map_partitions(encoded_df, process_partition, schema)


def _list_overlaps(doc_ids: pa.Array, alignment: Alignment) -> Columns:
    tokens_a = alignment.a
    tokens_b = alignment.b
    overlaps = alignment.overlaps()
    indices_a = overlaps.rows()
    indices_b = overlaps.columns
    doc_indices = tokens_a.owners()[indices_a]
    return {
        "doc_id": doc_ids.take(doc_indices),
        "position_a": indices_a - tokens_a.offsets[doc_indices],
        "position_b": indices_b - tokens_b.offsets[doc_indices],
        "id_a": tokens_a.ids[indices_a],
        "id_b": tokens_b.ids[indices_b],
        "shared_bytes": overlaps.values,
    }


def find_overlap_links(encoded_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return one row per pair of overlapping tokens, with their positions in the document, ids and ``shared_bytes``.

    A document has fewer overlap links than tokens.
    """
    schema = "doc_id long, position_a long, position_b long, id_a int, id_b int, shared_bytes int"
    return _map_alignments(encoded_df, pair, _list_overlaps, schema)


def _count_pairs(_: pa.Array, alignment: Alignment) -> Columns:
    linked_ids = alignment.linked_ids()
    packed_pairs, doc_counts = np.unique(
        linked_ids.ids_a << 32 | linked_ids.ids_b, return_counts=True
    )
    return {
        "id_a": packed_pairs >> 32,
        "id_b": packed_pairs & 0xFFFFFFFF,
        "documents": doc_counts,
    }


def count_linked_ids(encoded_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """For each ``id_a`` and ``id_b`` that co-occur in a group, count the ``documents`` in which they do.

    ``is_best`` flags the pairs with the highest count for their ``id_a``, including ties. Those rows map vocabulary A
    to vocabulary B.
    """

    def build_counts() -> DataFrame:
        counts_df = _map_alignments(
            encoded_df, pair, _count_pairs, "id_a int, id_b int, documents long"
        )
        counts_df = counts_df.groupBy("id_a", "id_b").agg(
            F.sum("documents").alias("documents")
        )
        # Each window partition is bounded by the size of vocabulary B.
        return counts_df.withColumn(
            "is_best",
            F.col("documents") == F.max("documents").over(Window.partitionBy("id_a")),
        )

    return materialize_result(encoded_df.sparkSession, build_counts)


def _hash_id_pairs(ids_a: np.ndarray, ids_b: np.ndarray) -> np.ndarray:
    """Hash each id pair to a 64-bit key. The mixing function is bijective, so keys never collide."""
    return mix64(ids_a.astype(np.int64) << 32 | ids_b)


def _entries(counts: pa.RecordBatch) -> Entries:
    ids_a, ids_b, *values = (
        column.to_numpy(zero_copy_only=False) for column in counts.columns
    )
    return _hash_id_pairs(ids_a, ids_b), np.stack(values)


def _score_chunk(
    doc_ids: pa.Array, alignment: Alignment, table: HashTable, pair: TokenizerPair
) -> Columns:
    linked_ids = alignment.linked_ids()
    encoder = encoder_of(pair)
    pair_keys = pa.array(
        _hash_id_pairs(linked_ids.ids_a, linked_ids.ids_b)
    ).dictionary_encode()
    doc_counts, is_best = table.look_up(pair_keys.dictionary.to_numpy()).take(
        pair_keys.indices.to_numpy(), axis=1
    )
    return {
        "doc_id": doc_ids,
        "n_a": np.diff(alignment.a.offsets),
        "n_b": np.diff(alignment.b.offsets),
        "n_groups": np.diff(alignment.group_offsets),
        "n_links": group_sums(linked_ids.links, linked_ids.offsets),
        "n_best": group_sums(linked_ids.links * is_best, linked_ids.offsets),
        "count_sum": group_sums(linked_ids.links * doc_counts, linked_ids.offsets),
        "groups": alignment.listings(max(len(encoder.a), len(encoder.b))),
    }


def score_alignments(
    encoded_df: DataFrame, counts: DataFrame, pair: TokenizerPair
) -> DataFrame:
    """Return each document's ``groups`` and score its links by their frequency in ``counts``, from this or another corpus.

    ``groups`` formats the ids as ``a1,a2|b1;a3|b2,b3``. ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups, and
    ``n_links`` counts the token pairs that share a group. ``n_best`` counts the links whose id pair is ``is_best``, and
    ``count_sum`` sums the pair counts over all links. A document with no tokens gets zeros and an empty ``groups``.
    """
    table = write_hash_table(
        counts.select("id_a", "id_b", "documents", "is_best"), _entries, width=2
    )
    return _map_alignments(
        encoded_df,
        pair,
        partial(_score_chunk, table=table, pair=pair),
        _ALIGNMENT_SCORE_SCHEMA,
    )


def align_documents(docs_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Run :func:`score_alignments` on every row of a corpus, using its own counts. Empty input gives empty output."""
    encoded_df = encode_documents(docs_df, pair)
    return score_alignments(encoded_df, count_linked_ids(encoded_df, pair), pair)
