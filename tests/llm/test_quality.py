"""Tests for the quality rules against a reference implementation that counts n-grams."""

from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from tallyhouse.llm.quality import drop_low_quality, with_quality_metrics
from tallyhouse.llm.suffix_arrays import SuffixArray
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_columns_preserved,
    documents,
    in_order,
    edge_case_rows,
    random_text,
    sorted_rows,
    words_of,
)


def repeated_ngram_positions(words, size):
    ngrams = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(size)
    }


def reference_quality_metrics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    word_chars = sum(map(len, words))
    n_repeat_words = len(repeated_ngram_positions(words, 3))
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    repeated_fraction = sum(
        len(words[position]) for position in repeated_ngram_positions(words, 5)
    ) / max(word_chars, 1)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
        repeated_fraction,
    )


def test_quality_metrics_match_reference(spark):
    texts = [
        random_text(seed, 30 + 9 * seed, vocabulary=1 + seed % 4) for seed in range(20)
    ]
    rows = [
        *enumerate(texts),
        (50, "a <b>\n\n \na <b>\na <b>\r\n \n#é|\na <b>"),
        (51, texts[3]),
        *edge_case_rows(),
    ]
    metrics_df = with_quality_metrics(
        documents(spark, rows, [*CONFLICTING_COLUMNS, "n_words"])
    )
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed repeated_fraction".split()
    assert sorted_rows(metrics_df, *columns) == in_order(
        reference_quality_metrics(*row) for row in rows
    )
    assert_columns_preserved(metrics_df)


@pytest.fixture
def borderline():
    def text_with_repeat(repeat_length, filler_length):
        return f"{random_text(1, repeat_length)} {random_text(2, filler_length)} {random_text(1, repeat_length)}"

    texts = [
        random_text(0, 49),
        random_text(0, 50),
        text_with_repeat(10, 60),
        text_with_repeat(20, 60),
        text_with_repeat(200, 3000),
        text_with_repeat(201, 3000),
    ]
    return list(enumerate(texts))


def test_thresholds_at_boundary_values(spark, borderline):
    assert sorted_rows(
        with_quality_metrics(documents(spark, borderline)),
        "doc_id",
        "base_failed",
        "longest_repeat",
        "kept",
    ) == [
        (0, True, 0, False),
        (1, False, 0, True),
        (2, False, 10, True),
        (3, False, 20, False),
        (4, False, 200, True),
        (5, False, 201, False),
    ]


def test_filtering_preserves_input_columns(spark, borderline):
    docs = documents(
        spark,
        [*borderline, (1, borderline[1][1]), (6, None)],
        [*CONFLICTING_COLUMNS, "kept"],
    )
    assert sorted_rows(drop_low_quality(docs), "doc_id", "kept") == [
        (1, "kept"),
        (1, "kept"),
        (2, "kept"),
        (4, "kept"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_quality_metrics(documents(spark, [])).collect() == []


def test_lcp_array_matches_naive_suffix_sort():
    rng = np.random.default_rng(0)
    for size in range(200):
        symbols = np.tile(rng.integers(1 + size % 3, size=size % 40), 1 + size % 4)
        suffixes = sorted(symbols[start:].tolist() for start in range(len(symbols)))
        assert SuffixArray(symbols).common_prefixes().tolist() == [
            len(commonprefix(pair)) for pair in pairwise(suffixes)
        ]
