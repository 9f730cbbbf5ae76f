"""Tests for sequence packing, using the tokenizer's encoding of each full text as the reference."""

import os
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse import SetupError
from tallyhouse.llm.packing import (
    TokenizerConfig,
    decompose_lengths,
    pack_documents,
    split_into_pieces,
)
from tallyhouse.llm.queries import get_word_tokenizer_config
from tallyhouse.llm.token_cache import TOKEN_ID_LIST_TYPE, WordCache
from tests.llm.corpus import documents, edge_case_rows, random_text, sorted_rows
from tests.support import settings

EDGE_CASE_TEXT = (
    "It's é ́ ΟΔΟΣ Σ \xa0   12,5%!! <|endoftext|>x <|endof text|> don 't \x1c\x85"
)


def test_lengths_decompose_into_descending_powers_of_two():
    doc_indices, lengths = decompose_lengths(np.array([5000, 1, 2048, 7]), 2048)
    assert lengths.tolist() == [2048, 2048, 512, 256, 128, 8, 1, 2048, 4, 2, 1]
    assert doc_indices.tolist() == [0, 0, 0, 0, 0, 0, 1, 2, 3, 3, 3]


@pytest.mark.parametrize("by_word", [True, False])
def test_sequences_contain_every_token_once_without_padding(spark, by_word):
    full_text_config = TokenizerConfig(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=50256
    )
    config = get_word_tokenizer_config() if by_word else full_text_config
    rows = [(1, EDGE_CASE_TEXT), *edge_case_rows()]
    tokenizer = Tokenizer.from_file(config.path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            config.end_id,
        ]
        start = 0
        while start < len(ids):
            length = min(2048, 1 << (len(ids) - start).bit_length() - 1)
            expected[
                doc_id,
                start,
                length,
                np.array(ids[start : start + length], "<u4").tobytes(),
                len(ids),
            ] += 1
            start += length

    pieces = pack_documents(documents(spark, rows), config).collect()
    assert (
        Counter(
            (row.doc_id, row.start, row.length, bytes(row.ids), row.doc_tokens)
            for row in pieces
        )
        == expected
    )
    assert len({row.sequence_id for row in pieces}) == len(pieces)
    assert all(row.offset == 0 and row.length == 2**row.bucket for row in pieces)


def test_word_normalization_and_cache_eviction_preserve_token_ids(spark):
    rng = random.Random(0)
    config = replace(get_word_tokenizer_config(), cache_bytes=2_000)
    fragments = [
        *"JEaß\u030c\u0301ÉΣİ.,!?'|<7 \n",
        "'S",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        " ",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=12))) for doc_id in range(3000)]
    tokenizer = Tokenizer.from_file(config.path)
    encodings = [tokenizer.encode(text, add_special_tokens=False) for _, text in rows]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        pieces = (
            split_into_pieces(documents(spark, rows), config)
            .select("doc_id", "start", "ids")
            .collect()
        )
    ids = np.frombuffer(b"".join(piece.ids for piece in sorted(pieces)), "<u4").tolist()
    assert ids == [
        token_id
        for encoding in encodings
        for token_id in (*encoding.ids, config.end_id)
    ]


def test_cache_evicts_only_words_not_recently_used():
    encode_counts = Counter()

    def encode(words):
        encode_counts.update(words.to_pylist())
        return pa.array([[len(word)] for word in words.to_pylist()], TOKEN_ID_LIST_TYPE)

    cache = WordCache(encode, max_bytes=300)
    for words in (
        ["early"] * 3,
        *(["common", f"rare {i}"] for i in range(50)),
        ["early"],
    ):
        assert cache.encode(pa.array(words, pa.large_binary())).to_pylist() == [
            [len(word)] for word in words
        ]
    assert (encode_counts[b"common"], encode_counts[b"early"]) == (1, 2)


def test_sequence_ids_are_consecutive_per_bucket_and_independent_of_partitioning(spark):
    rows = [(seed, random_text(seed, 40)) for seed in range(30)]
    config = replace(get_word_tokenizer_config(), end_id=7)
    columns = ("bucket", "shard", "sequence_id", "doc_id", "start")
    first, second = (
        sorted_rows(pack_documents(docs, config, max_length=16, shards=2), *columns)
        for docs in (documents(spark, rows), documents(spark, rows[::-1]).coalesce(1))
    )
    assert first == second
    for group in {row[:2] for row in first}:
        sequence_ids = sorted(row[2] for row in first if row[:2] == group)
        assert sequence_ids == list(range(sequence_ids[0], sequence_ids[-1] + 1))


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(SetupError):
        pack_documents(
            documents(spark, []), get_word_tokenizer_config(), max_length=1000
        )
