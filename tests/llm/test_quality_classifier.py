"""Tests for the quality classifier: statistics and trees against reference implementations, and held-out accuracy."""

import math
import string
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse import SetupError
from tallyhouse.llm import quality_classifier, queries
from tallyhouse.llm.boosted_trees import BoostingParams, find_best_splits, fit_forest
from tallyhouse.llm.quality_classifier import (
    STATISTICS,
    measure,
    train_quality_model,
    with_quality_score,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    lower,
    edge_case_rows,
    random_text,
    sorted_rows,
    words_of,
)


def true_fraction(flags):
    flags = list(flags)
    return sum(flags) / max(len(flags), 1)


def duplicate_fraction(items):
    return (len(items) - len(set(items))) / max(len(items), 1)


def reference_text_statistics(text):
    data = (text or "").encode()
    words = words_of(lower(text))
    lines = [
        tuple(words_of(line)) for line in lower(text).split("\n") if words_of(line)
    ]
    char_classes = {
        "upper": string.ascii_uppercase,
        "digit": string.digits,
        "space": string.whitespace,
    }
    char_classes |= {
        "sentence_end": ".!?",
        "prose_mark": ",;:'\"()-",
        "symbol": "#$%&*+/<=>@[\\]^_`{|}~",
    }
    return {
        f"{name}_share": true_fraction(chr(byte) in chars for byte in data)
        for name, chars in char_classes.items()
    } | {
        "non_ascii_share": true_fraction(byte > 127 for byte in data),
        "byte_entropy": sum(
            count / len(data) * math.log2(len(data) / count)
            for count in Counter(data).values()
        ),
        "word_count": len(words),
        "mean_word_length": true_fraction(map(len, words)),
        "short_word_share": true_fraction(
            len(word) <= 3 and any(map(str.isalpha, word)) for word in words
        ),
        "long_word_share": true_fraction(len(word) >= 25 for word in words),
        "letterless_word_share": true_fraction(
            not any(map(str.isalpha, word)) for word in words
        ),
        "distinct_word_share": len(set(words)) / max(len(words), 1),
        "top_word_share": max(Counter(words).values(), default=0) / max(len(words), 1),
        "repeated_pair_share": duplicate_fraction(list(zip(words, words[1:]))),
        "repeated_phrase_share": duplicate_fraction(
            list(zip(*(words[shift:] for shift in range(5))))
        ),
        "mean_line_words": true_fraction(map(len, lines)),
        "finished_line_share": true_fraction(line[-1][-1] in ".!?" for line in lines),
        "repeated_line_share": duplicate_fraction(lines),
    }


@pytest.mark.parametrize(
    "texts",
    [
        [
            "Buy NOW!! $$$ (5%)\n\nbuy  now!! $$$ (5%)\r\nEnd.",
            *(text for _, text in edge_case_rows()),
        ],
        [None],
        ["a b"],
    ],
)
def test_statistics_match_reference_on_full_text(texts):
    stats = measure(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert {name: stats[name][i] for name in STATISTICS} == pytest.approx(
            reference_text_statistics(text)
        )


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(0)
    params = BoostingParams(bins=6, min_gain=1.5)
    binned = rng.integers(6, size=(3, 400))
    nodes = rng.integers(7, size=400)
    grad_hess = np.stack([rng.normal(size=400), rng.uniform(size=400) + 0.5])

    def leaf_score(mask):
        return (
            grad_hess[0, mask].sum() ** 2
            / (grad_hess[1, mask].sum() + params.ridge)
            / 2
        )

    def split_gain(mask, feature, last_bin):
        return (
            leaf_score(mask & (binned[feature] <= last_bin))
            + leaf_score(mask & (binned[feature] > last_bin))
            - leaf_score(mask)
        )

    features, last_bins = find_best_splits(binned, nodes, 8, grad_hess, params)
    assert 0 < (last_bins == 5).sum() < 8
    for node in range(8):
        best_gain = max(
            split_gain(nodes == node, *split) for split in product(range(3), range(6))
        )
        assert split_gain(
            nodes == node, features[node], last_bins[node]
        ) == pytest.approx(best_gain if best_gain > 1.5 else 0)


def test_forest_learns_feature_interaction_and_matches_per_tree_predictions():
    values = np.random.default_rng(1).normal(size=(3000, 5))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > -0.5)).astype(float)
    forest = fit_forest(values[:2500], labels[:2500])

    def predict_tree(tree, row, node=0):
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        goes_left = row[forest.features[tree, node]] <= forest.thresholds[tree, node]
        return predict_tree(tree, row, 2 * node + (1 if goes_left else 2))

    logits = [
        forest.bias + sum(predict_tree(tree, row) for tree in range(len(forest.leaves)))
        for row in values[2500:]
    ]
    assert forest.predict(values[2500:]) == pytest.approx(
        1 / (1 + np.exp(-np.array(logits)))
    )
    assert np.mean((np.array(logits) > 0) == labels[2500:]) > 0.97


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        sorted_rows(scores.filter("held_out"), "quality", "predicted")
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.95 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert (
        confusion_matrix[0, 0]
        >= 0.8 * (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0
    )


def test_trains_on_bounded_sample_and_handles_edge_case_rows_and_labels(
    spark, monkeypatch
):
    rows = [
        (doc_id, random_text(doc_id, 40) + " ###" * 20 * (doc_id % 2))
        for doc_id in range(80)
    ] + edge_case_rows()
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(80)] + [
        (None, 1),
        (0, None),
        (2, 0),
        (907, 1),
        (5000, 0),
    ]
    docs = documents(spark, rows)
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    samples = []

    def fit_forest_spy(values, *args):
        samples.append(values.tolist())
        return fit_forest(values, *args)

    monkeypatch.setattr(quality_classifier, "fit_forest", fit_forest_spy)
    model, _ = (
        train_quality_model(df, labels, max_documents=60)
        for df in (docs, documents(spark, rows[::-1]))
    )
    assert len(samples[0]) == 60 and samples[0] == samples[1]

    scored_df = with_quality_score(docs, model)
    assert_columns_preserved(scored_df)
    results = scored_df.select("doc_id", "score", "predicted").collect()
    assert len(results) == len(rows) and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in results
    )
    scores = {row.doc_id: row.score for row in results}
    assert all((scores[doc_id] >= 0.7) == (doc_id % 2 == 0) for doc_id in range(80))
    assert scores[900] == scores[901]


def test_handles_empty_documents_and_labels(spark):
    model = train_quality_model(
        documents(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert sorted_rows(with_quality_score(documents(spark, []), model), "score") == []
    assert sorted_rows(
        with_quality_score(documents(spark, [(1, "any")]), model), "score", "predicted"
    ) == [(0.5, 0)]


def test_boosting_params_reject_zero_trees():
    with pytest.raises(SetupError):
        BoostingParams(trees=0)
