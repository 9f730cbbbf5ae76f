"""Tests for the toxicity classifier: held-out accuracy and sentence-level attribution. The insults are made-up words."""

import math
import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    extract_evidence,
    compute_loss_gradient,
    train_toxicity_model,
    with_toxicity,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_columns_preserved,
    documents,
    lower,
    edge_case_rows,
    random_text,
    sorted_rows,
)

INSULTS = ["blorf", "Snargle", "grümp", "zibbet"]


def make_labelled_documents(count):
    """Yield (doc_id, text, insult) rows, where `insult` is the toxic sentence in every fourth document, otherwise None."""
    rng = random.Random(0)
    for doc_id in range(count):
        sentences = [
            random_text(rng.randrange(10**9), rng.randint(3, 12), 300)
            for _ in range(rng.randint(1, 30))
        ]
        insult = (
            f"{random_text(doc_id, 3, vocabulary=300)} {rng.choice(INSULTS)} é1"
            if doc_id % 4 == 0
            else None
        )
        sentences.insert(rng.randint(0, len(sentences)), insult or "")
        yield doc_id, rng.choice([". ", "!\n"]).join(sentences), insult


def labels(spark, rows):
    return spark.createDataFrame(
        [(*row, "x") for row in rows], "doc_id long, toxic int, text string"
    )


def test_learns_toxic_sentences_from_document_labels(spark):
    rows = list(make_labelled_documents(600))
    docs = documents(
        spark,
        [*(row[:2] for row in rows), *edge_case_rows()],
        [*CONFLICTING_COLUMNS, "score"],
    )
    noisy_labels = [
        (doc_id, int(bool(insult)) ^ (doc_id % 50 == 1))
        for doc_id, _, insult in rows[:400]
    ]
    model = train_toxicity_model(
        docs,
        labels(
            spark, [*noisy_labels, (0, 0), (None, 1), (900, 0), (901, None), (5000, 1)]
        ),
    )
    scored_df = with_toxicity(docs, model)
    results = {row.doc_id: row for row in scored_df.collect()}

    for doc_id, text, insult in rows[400:]:
        assert results[doc_id].predicted == bool(insult)
        assert [text[span.start : span.end] for span in results[doc_id].offending] == [
            insult
        ] * bool(insult)
    assert all(
        0 < results[doc_id].score < 0.5 and not results[doc_id].offending
        for doc_id, _ in edge_case_rows()
    )
    assert results[900].score == results[901].score
    assert_columns_preserved(scored_df)


def test_long_documents_cause_no_false_positives_or_negatives(spark):
    rows = list(make_labelled_documents(400))
    labels_df = labels(
        spark, [(doc_id, int(bool(insult))) for doc_id, _, insult in rows]
    )
    model = train_toxicity_model(documents(spark, [row[:2] for row in rows]), labels_df)
    non_toxic_text = ". ".join(random_text(seed, 5, 300) for seed in range(2_000))
    held_out_df = documents(
        spark, [(1, non_toxic_text), (2, f"{non_toxic_text} blorf")]
    )
    assert sorted_rows(with_toxicity(held_out_df, model), "doc_id", "predicted") == [
        (1, 0),
        (2, 1),
    ]


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    rows = list(make_labelled_documents(200))
    labels_df = labels(
        spark, [(doc_id, int(bool(insult))) for doc_id, _, insult in rows]
    )
    forward_df, reversed_df = (
        documents(spark, [row[:2] for row in ordered_rows])
        for ordered_rows in (rows, rows[::-1])
    )
    first, second = (
        train_toxicity_model(docs, labels_df, TrainingConfig(max_bytes=60_000))
        for docs in (forward_df, reversed_df)
    )
    assert len(first.weights) and first.weights == pytest.approx(second.weights)
    assert not len(
        train_toxicity_model(
            forward_df, labels_df, TrainingConfig(max_documents=2)
        ).weights
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity_model(documents(spark, []), labels(spark, []))
    assert sorted_rows(
        with_toxicity(documents(spark, [(1, "blorf. " * 20)]), model), "predicted"
    ) == [(0,)]
    assert with_toxicity(documents(spark, []), model).collect() == []


def reference_word_features(word):
    prefixes = [
        int.from_bytes(word[:size]) for size in (4, 5, 6, 7) if len(word) >= size
    ]
    return [
        xxh3_64_intdigest(word + b" "),
        *mix64(np.array(prefixes, np.uint64)).tolist(),
    ]


def reference_noisy_or(text, model):
    weights = dict(zip(model.features.tolist(), model.weights))
    non_toxic_prob = 1 / (1 + math.exp(model.leak))
    for sentence in re.split(r"[.!?\n]", lower(text)):
        words = set(re.findall(rb"[0-9a-z\x80-\xff]+", sentence.encode()))
        sentence_score = (
            sum(
                sum(
                    weights.get(feature, 0) for feature in reference_word_features(word)
                )
                ** 4
                for word in words
            )
            ** 0.25
        )
        non_toxic_prob *= (1 + math.exp(model.bias)) / (
            1 + math.exp(model.bias + sentence_score)
        )
    return 1 - non_toxic_prob


@pytest.fixture
def random_model():
    words = [*map(lower, INSULTS), "snarl", *(f"w{i}" for i in range(20))]
    features = np.unique(
        np.array(
            [
                feature
                for word in words
                for feature in reference_word_features(word.encode())
            ],
            np.uint64,
        )
    )
    return ToxicityModel(
        features,
        np.random.default_rng(0).uniform(0.1, 1.5, len(features)),
        bias=-4.0,
        leak=-3.0,
    )


def test_scores_match_reference_noisy_or_for_any_sentence_length(spark, random_model):
    rows = [
        *(row[:2] for row in make_labelled_documents(40)),
        (50, f"blorf {random_text(1, 500, 300)} snargles"),
        (51, None),
    ]
    scores = dict(
        with_toxicity(documents(spark, rows), random_model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {doc_id: reference_noisy_or(text, random_model) for doc_id, text in rows}
    )


def test_loss_gradient_matches_finite_differences(random_model):
    _, texts, insults = zip(*make_labelled_documents(8))
    parameters = np.append(random_model.weights, [random_model.bias, random_model.leak])

    def loss(theta):
        model = replace(
            random_model, weights=theta[:-2], bias=theta[-2], leak=theta[-1]
        )
        probs = [reference_noisy_or(text, model) for text in texts]
        return -sum(
            math.log(prob if insult else 1 - prob)
            for prob, insult in zip(probs, insults)
        )

    evidence = extract_evidence(pa.array(texts), random_model.features)
    gradient = compute_loss_gradient(
        parameters, evidence, np.array(insults, bool), np.ones(len(evidence.owners))
    )
    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-5
        for step in 1e-5 * np.eye(len(parameters))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)
