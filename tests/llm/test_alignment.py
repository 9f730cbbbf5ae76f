"""Test cross-tokenizer alignment against a reference that encodes whole texts and pairs tokens one by one."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse import SetupError
from tallyhouse.llm import lookup_tables
from tallyhouse.llm.alignment import corpus
from tallyhouse.llm.alignment.links import Alignment
from tallyhouse.llm.alignment.sparse import SparseRows
from tallyhouse.llm.alignment.tokens import PairEncoder, Tokens
from tallyhouse.llm.queries import (
    token_alignments,
    get_tokenizer_pair,
    get_word_tokenizer_config,
)
from tests.llm.corpus import documents, in_order, edge_case_rows, sorted_rows

TEXT_FRAGMENTS = [
    *"ab  é×,語\U0001f600\n\n\t\r'.1\xa0 　\x85\x1c\x00",
    "'s",
    " the",
    "tion",
    "<|endoftext|>",
    "</s>",
]


def adversarial_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(1, 25)))
        for _ in range(count)
    ] + [" ", "a ▁b", "<0x41>"]


@pytest.fixture(scope="module")
def tokens_of():
    """Return a function that encodes a text into (token ID, end byte offset) pairs with each tokenizer."""
    byte_level_tokenizer = Tokenizer.from_file(get_tokenizer_pair().path_a)
    byte_level_tokenizer.encode_special_tokens = True
    sp_model = SentencePieceProcessor(model_file=get_tokenizer_pair().path_b)

    def piece_to_bytes(piece_id):
        piece = sp_model.id_to_piece(piece_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def tokenize(text):
        a = byte_level_tokenizer.encode(f" {text}", add_special_tokens=False)
        b = sp_model.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b)) != f" {text}".encode():
            return [], []
        return list(zip(a.ids, accumulate(map(len, a.tokens)))), list(
            zip(b, accumulate(map(len, map(piece_to_bytes, b))))
        )

    return tokenize


def reference_alignment_groups(sides):
    shared_boundaries = {end for _, end in sides[0]} & {end for _, end in sides[1]}
    groups = [([], []) for _ in shared_boundaries]
    for side, tokens in enumerate(sides):
        group_index = 0
        for token_id, end in tokens:
            groups[group_index][side].append(token_id)
            group_index += end in shared_boundaries
    return groups


def reference_alignment_stats(rows, tokens_of):
    groups = [reference_alignment_groups(tokens_of(text)) for _, text in rows]
    links = [Counter() for _ in rows]
    for doc_links, doc_groups in zip(links, groups):
        for a, b in doc_groups:
            doc_links.update(
                {
                    (x, y): m * n
                    for (x, m), (y, n) in product(
                        Counter(a).items(), Counter(b).items()
                    )
                }
            )
    doc_freqs = Counter(pair for doc_links in links for pair in doc_links)
    max_doc_freqs = defaultdict(int)
    for (id_a, _), count in doc_freqs.items():
        max_doc_freqs[id_a] = max(max_doc_freqs[id_a], count)
    return in_order(
        (
            doc_id,
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            doc_links.total(),
            sum(
                num_links
                for pair, num_links in doc_links.items()
                if doc_freqs[pair] == max_doc_freqs[pair[0]]
            ),
            sum(num_links * doc_freqs[pair] for pair, num_links in doc_links.items()),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group)
                for group in doc_groups
            ),
        )
        for (doc_id, _), doc_groups, doc_links in zip(rows, groups, links)
    )


def to_dense(matrix, width):
    dense = np.zeros((len(matrix), width), np.int64)
    dense[matrix.rows(), matrix.columns] = matrix.values
    return dense


@pytest.mark.parametrize("entries", [0, 5, 200])
def test_sparse_product_and_transpose_match_dense(entries):
    rng = np.random.default_rng(entries)
    left, right = (
        SparseRows.of_occurrences(*rng.integers(9, size=(2, entries)), height=9)
        for _ in range(2)
    )
    assert to_dense(left, 9).sum() == entries
    assert (to_dense(left @ right, 9) == to_dense(left, 9) @ to_dense(right, 9)).all()
    assert (
        to_dense(left.transposed(), 9) == to_dense(left, 9).T[: len(left.transposed())]
    ).all()


@pytest.mark.parametrize("by_word", [True, False])
def test_token_ids_match_whole_text_encoding(tokens_of, by_word):
    texts = [None, "", *adversarial_texts(5000)]
    encoder = PairEncoder(replace(get_tokenizer_pair(), by_word=by_word))
    for text, *sides in zip(texts, *encoder.encode(pa.array(texts))):
        ids = [np.frombuffer(side.as_py(), "<u2").tolist() for side in sides]
        assert ids == [
            [token_id for token_id, _ in side] for side in tokens_of(text)
        ], text


def test_documents_are_scored_with_corpus_wide_counts(spark, tokens_of, monkeypatch):
    monkeypatch.setattr(lookup_tables, "ENTRIES_PER_SHARD", 500)
    rows = [*enumerate(adversarial_texts(300)), *edge_case_rows()]
    pair = get_tokenizer_pair()
    encoded_df = corpus.encode_documents(
        documents(spark, rows, extra=("ids_a", "groups", "doc")), pair
    )
    scored_df = corpus.score_alignments(
        encoded_df, corpus.count_linked_ids(encoded_df, pair), pair
    )
    assert sorted_rows(scored_df, "*") == reference_alignment_stats(rows, tokens_of)


def test_overlap_links_pair_tokens_with_overlapping_byte_ranges(spark, tokens_of):
    rows = list(enumerate([None, *adversarial_texts(100)]))
    expected = []
    for doc_id, text in rows:
        a, b = (
            [(*token, side[pos - 1][1] if pos else 0) for pos, token in enumerate(side)]
            for side in tokens_of(text)
        )
        for (pos_a, (id_a, end_a, start_a)), (pos_b, (id_b, end_b, start_b)) in product(
            enumerate(a), enumerate(b)
        ):
            if (overlap := min(end_a, end_b) - max(start_a, start_b)) > 0:
                expected.append((doc_id, pos_a, pos_b, id_a, id_b, overlap))
    encoded_df = corpus.encode_documents(documents(spark, rows), get_tokenizer_pair())
    assert sorted_rows(
        corpus.find_overlap_links(encoded_df, get_tokenizer_pair()), "*"
    ) == in_order(expected)


def test_large_group_links_are_counted_without_materializing_them():
    def make_tokens(ids, sizes):
        return Tokens(np.array(ids), np.array([0, len(ids)]), np.array(sizes))

    size = 200_000
    alignment = Alignment(
        make_tokens([7] * size, [2] * size),
        make_tokens([1, *[2] * (size - 1), 1], [1, *[2] * (size - 1), 1]),
    )
    assert alignment.linked_ids().links.tolist() == [2 * size, size * (size - 1)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, "▁")], [(1, "unbelievably"), (2, "")]]
)
def test_report_hashes_only_documents_with_tokens(spark, tmp_path, tokens_of, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    reference_rows = reference_alignment_stats(rows, tokens_of)
    expected = [
        (*stats, groups and sha256(groups.encode()).hexdigest())
        for *stats, groups in reference_rows
    ]
    assert sorted_rows(token_alignments(spark, str(tmp_path)), "*") == expected


def test_first_tokenizer_must_be_lossless():
    with pytest.raises(SetupError):
        PairEncoder(
            replace(get_tokenizer_pair(), path_a=get_word_tokenizer_config().path)
        )
