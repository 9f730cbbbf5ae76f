"""Tests for substring deduplication against a reference implementation that stores every n-gram in a set."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import substring_dedup
from tallyhouse.llm.fm_index import FMIndex
from tallyhouse.llm.substring_dedup import drop_repeated_passages
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    in_order,
    edge_case_rows,
    random_text,
    sorted_rows,
    words_of,
)


def reference_substring_dedup(rows, size):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        words, removed = words_of(row[1]), set()
        for start in range(len(words) - size + 1):
            if (ngram := tuple(words[start : start + size])) in seen:
                removed |= set(range(start, start + size))
            seen.add(ngram)
        results[row] = (
            len(words),
            len(removed),
            [word for position, word in enumerate(words) if position not in removed],
        )
    return in_order((row[0], *results[row]) for row in rows)


@pytest.mark.parametrize("window, max_crowd", [(20, 500), (6, 2)])
def test_substring_dedup_matches_reference_regardless_of_sharding(
    spark, window, max_crowd
):
    passage = random_text(0, 70).split()
    rows = [
        *(
            (
                n,
                f"{random_text(n, n)} {' '.join(passage[n % 9 : 12 + 2 * n])}\n{random_text(100 + n, n % 5)}",
            )
            for n in range(1, 30)
        ),
        *((n, random_text(n, 400, vocabulary=1)) for n in range(30, 34)),
        (40, f"{random_text(40, 25)} x {random_text(40, 25)} y {random_text(40, 19)}"),
        (41, "\t".join(passage).upper()),
        (None, " ".join(passage[40:])),
        *[(42, " ".join(passage))] * 2,
        (950, random_text(904, 3_000)),
        *edge_case_rows(),
    ]
    deduped_df = drop_repeated_passages(
        documents(spark, rows), window=window, max_crowd=max_crowd, shard_bytes=30_000
    )
    actual = sorted_rows(deduped_df, "doc_id", "n_words", "n_removed", "text")
    assert in_order(
        (*row[:3], words_of(row[3])) for row in actual
    ) == reference_substring_dedup(rows, window)
    assert_columns_preserved(deduped_df)


def test_preserves_whitespace_and_reports_removed_spans(spark):
    docs = documents(
        spark,
        [(1, "a b c"), (2, " é\ta  b\nc \n y\n\na b c\n"), (3, "a b c"), (4, None)],
    )
    deduped_df = drop_repeated_passages(docs, window=3)
    assert sorted_rows(deduped_df, "doc_id", "text", "removed_spans") == [
        (1, "a b c", []),
        (2, " é\ty\n\n", [(1, 4), (5, 8)]),
        (3, "", [(0, 3)]),
        (4, "", []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []


def test_removes_nothing_when_index_search_finds_no_matches(spark, monkeypatch):
    def search_without_matches(shard, window):
        def stub_matching_statistics(index, stream, ends, *_, **__):
            return np.zeros((2, len(ends)), np.int64)

        with patch.object(FMIndex, "matching_statistics", stub_matching_statistics):
            return substring_dedup._search_shard(shard, window)

    monkeypatch.setattr(substring_dedup, "_search_shard", search_without_matches)
    docs = documents(
        spark,
        [
            (doc_id, f"{random_text(doc_id, doc_id)} {random_text(0, 90)}")
            for doc_id in range(9)
        ],
    )
    assert (
        sorted_rows(drop_repeated_passages(docs, max_crowd=2), "n_removed")
        == [(0,)] * 9
    )


def test_frequent_passage_is_excluded_from_anchor_join():
    texts = [random_text(0 if doc_id % 3 == 0 else doc_id, 60) for doc_id in range(90)]
    runs = substring_dedup._compute_anchor_runs(
        pa.record_batch({"doc": range(90), "text": texts}), window=20
    )
    join_keys = runs["anchor"][~runs["recurs"]]
    assert runs["recurs"][runs["doc"].to_numpy() % 3 == 0].all()
    assert 0 < len(join_keys) == len(set(join_keys))
