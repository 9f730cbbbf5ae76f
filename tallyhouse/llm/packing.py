"""Pack documents into training sequences by power-of-two decomposition (Pouransari et al., 2024).

A document of 5,000 tokens is split into pieces of 2048, 2048, 512, 256, 128 and 8. Each piece is a complete sequence,
and batches are sampled from buckets of equal-length sequences. No padding is needed and no sequence spans documents.
"""

from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import SetupError
from tallyhouse.llm.arrays import binary_array, sizes_to_offsets
from tallyhouse.llm.documents import select_keyed_texts
from tallyhouse.llm.tasks import Columns, map_chunks
from tallyhouse.llm.token_cache import (
    CACHE_BYTES,
    CHUNK_BYTES,
    IS_CLOSING_PUNCTUATION,
    IS_LETTER,
    TOKEN_DTYPE,
    WordCache,
    WordEncoder,
    encode_each,
    load_tokenizer,
)
from tallyhouse.llm.words import split_words
from tallyhouse.runtime.sizing import input_bytes

_PLAIN_WORD = "[a-zß-öø-ÿ]+"
_SHARDS_PER_PARTITION = 4
_INPUT_BYTES_PER_SHARD = 128 * 2**20
_MAX_SHARDS = 2**24
_SEQUENCES_PER_SHARD = 2**32


@dataclass(frozen=True)
class TokenizerConfig:
    """Settings for converting texts to token ids.

    path: path to a ``tokenizers`` file, which must be readable by every executor
    end_id: the token id appended to each document
    by_word: encode each distinct word only once, which is much faster and produces the same ids. Only valid for a
        case-insensitive byte-level BPE tokenizer that drops whitespace and encodes each run of letters independently.
    cache_bytes: the memory budget for each worker's cache of frequently used words
    """

    path: str
    end_id: int
    by_word: bool = False
    cache_bytes: int = CACHE_BYTES


def _pretokenize(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts into words and closing punctuation, and return them with each text's offset.

    Words are normalized so that "The," and "the" share a cache entry. An initial capital is lowercased, or punctuation
    split off, only next to ASCII, where no accent can change the tokenizer's output.
    """
    words = split_words(texts)
    data = np.frombuffer(words.spaced, np.uint8).copy()
    bounds = words.spaced_offsets
    first_pos, last_pos = bounds[:-1], bounds[1:] - 2
    data[first_pos[IS_LETTER[data[first_pos]] & (data[first_pos + 1] < 0x80)]] |= 0x20
    has_punct = IS_CLOSING_PUNCTUATION[data[last_pos]] & IS_LETTER[data[last_pos - 1]]
    bounds = bounds - np.arange(len(bounds))
    punct_indices = np.flatnonzero(has_punct)
    split_offsets = np.insert(bounds, punct_indices + 1, bounds[punct_indices + 1] - 1)
    return (
        binary_array(data[data != ord(" ")], split_offsets),
        words.offsets + sizes_to_offsets(has_punct)[words.offsets],
    )


class _Encoder:
    """Per-worker tokenizer. Both methods return the concatenated token ids of all texts and each text's offset."""

    def __init__(self, tokenization: TokenizerConfig):
        self._tokenizer = load_tokenizer(tokenization.path)
        if tokenization.by_word:
            self._cache = WordCache(
                WordEncoder(self._tokenizer, _PLAIN_WORD).encode,
                tokenization.cache_bytes,
            )

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = encode_each(self._tokenizer, texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = _pretokenize(texts)
        ids = self._cache.encode(words)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets]


@lru_cache(maxsize=1)
def _get_encoder(tokenization: TokenizerConfig) -> _Encoder:
    return _Encoder(tokenization)


def decompose_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split lengths into descending powers of two up to ``max_length``. Return each piece's document index and size."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // lengths
    counts[:, 1:] %= 2
    doc_indices, length_indices = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(lengths)
    )
    return doc_indices, lengths[length_indices]


def _tokenize_and_split(
    chunk: pa.RecordBatch, tokenization: TokenizerConfig, max_length: int
) -> Columns:
    encoder = _get_encoder(tokenization)
    ids, offsets = (
        encoder.encode_words if tokenization.by_word else encoder.encode_texts
    )(chunk["text"])
    ids = np.insert(ids, offsets[1:], tokenization.end_id)
    doc_lengths = np.diff(offsets) + 1
    doc_indices, lengths = decompose_lengths(doc_lengths, max_length)
    piece_offsets = sizes_to_offsets(lengths)
    return {
        "doc_id": chunk["doc_id"].take(doc_indices),
        "start": piece_offsets[:-1] - sizes_to_offsets(doc_lengths)[doc_indices],
        "length": lengths,
        "ids": binary_array(ids, piece_offsets * TOKEN_DTYPE.itemsize),
        "doc_tokens": doc_lengths[doc_indices],
    }


def split_into_pieces(
    docs: DataFrame, tokenization: TokenizerConfig, max_length: int = 2048
) -> DataFrame:
    """Return one row per piece, with ``doc_id``, ``start``, ``length``, ``ids`` and the document's ``doc_tokens``.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text yields one piece containing the end id.
    Duplicate rows yield duplicate pieces. Other columns are dropped.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise SetupError("max_length must be a power of two")
    return map_chunks(
        select_keyed_texts(docs).select("doc.doc_id", "text"),
        partial(_tokenize_and_split, tokenization=tokenization, max_length=max_length),
        "doc_id long, start long, length long, ids binary, doc_tokens long",
        CHUNK_BYTES,
    )


def _default_shard_count(pieces: DataFrame) -> int:
    min_shards = _SHARDS_PER_PARTITION * int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shards_by_size = input_bytes(pieces) // _INPUT_BYTES_PER_SHARD
    # Spark reports a very large estimate when the size is unknown.
    return (
        max(shards_by_size, min_shards) if shards_by_size <= _MAX_SHARDS else min_shards
    )


def assign_sequences(pieces: DataFrame, shards: int | None = None) -> DataFrame:
    """Assign each piece to its own sequence, adding ``sequence_id``, ``offset`` (always 0), ``bucket`` and ``shard``.

    ``bucket`` is the base-2 logarithm of the length. Each bucket is hash-partitioned into ``shards`` in pseudo-random
    order. Sequence ids are consecutive within a bucket and shard, so a batch is a range of ids. The ids depend only on
    the pieces and ``shards``, which defaults to one shard per 128 MiB of input and at least four per shuffle
    partition.
    """
    shards = shards or _default_shard_count(pieces)
    row_hash = F.xxhash64(F.struct("*"))
    bucketed = pieces.withColumns(
        {"draw": row_hash, "bucket": F.bit_count(F.col("length") - 1)}
    )
    bucketed = bucketed.withColumn("shard", F.pmod("draw", F.lit(shards)))
    position = (
        F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("draw")) - 1
    )
    sequence_id = (
        F.col("bucket") * shards + F.col("shard")
    ) * _SEQUENCES_PER_SHARD + position
    return bucketed.select(
        *pieces.columns,
        sequence_id.alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        "bucket",
        "shard"
    )


def pack_documents(
    docs: DataFrame,
    tokenization: TokenizerConfig,
    *,
    max_length: int = 2048,
    shards: int | None = None
) -> DataFrame:
    """Build tokenized training sequences by applying :func:`split_into_pieces`, then :func:`assign_sequences`."""
    return assign_sequences(split_into_pieces(docs, tokenization, max_length), shards)
