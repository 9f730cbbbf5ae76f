"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import ngram_counts
from tallyhouse.llm.kneser_ney import (
    LanguageModel,
    estimate_discounts,
    token_probabilities,
    train_language_model,
    with_perplexity,
)
from tallyhouse.llm.ngram_counts import tokenize
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    in_order,
    lower,
    edge_case_rows,
    sorted_rows,
    words_of,
)

BEGIN, END = " begin", " end"


def sentences(count, seed):
    """Generate texts from a Markov chain in which each word depends on the previous one."""
    rng = random.Random(seed)
    for _ in range(count):
        word_ids = [0]
        while rng.random() < 0.93:
            word_ids.append((word_ids[-1] * 7 + int(rng.paretovariate(1))) % 60)
        yield " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


def extract_ngrams(text, order):
    tokens = [BEGIN] * (order - 1) + words_of(lower(text)) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        sizes = range(1, order + 1)
        raw_counts = {
            size: Counter(
                ngram for text in texts for ngram in extract_ngrams(text, size)
            )
            for size in sizes
        }
        self.unigrams = raw_counts[1]
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for size, counts in raw_counts.items():
            continuation_counts = Counter(
                ngram[1:] for ngram in raw_counts.get(size + 1, ())
            )
            adjusted_counts = {
                ngram: (
                    counts[ngram]
                    if size == order or ngram[0] == BEGIN
                    else continuation_counts[ngram]
                )
                for ngram in counts
            }
            counts_of_counts = Counter(adjusted_counts.values())
            self.discounts[size] = [
                0,
                *estimate_discounts(
                    [counts_of_counts[count] for count in (1, 2, 3, 4)]
                ),
            ]
            for ngram, count in adjusted_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count

    @cache
    def masses(self, context):
        counts = self.followers[context].values()
        return sum(counts), sum(
            self.discounts[len(context) + 1][min(count, 3)] for count in counts
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.unigrams) + 1)
        (total, discount_mass), count = (
            self.masses(ngram[:-1]),
            self.followers[ngram[:-1]][ngram[-1]],
        )
        backoff_prob = self.probability(ngram[1:])
        return (
            (
                count
                - self.discounts[len(ngram)][min(count, 3)]
                + discount_mass * backoff_prob
            )
            / total
            if total
            else backoff_prob
        )

    def scores(self, text):
        counts = [self.unigrams[ngram] for ngram in extract_ngrams(text, 1)]
        smoothed_total = self.unigrams.total() + len(self.unigrams) + 1
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        score = sum(
            math.log10(self.probability(ngram))
            for ngram in extract_ngrams(text, self.order)
        )
        return len(counts), sum(map(bool, counts)), base_score, score


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts([100, 50, 25, 10]) == pytest.approx([0.5, 1.25, 2.2])
    assert (
        estimate_discounts([0, 0, 0, 0])
        == estimate_discounts([9, 0, 0, 0])
        == [0.5, 1, 1.5]
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference(spark, order):
    training_rows = [*enumerate(sentences(300, seed=1)), *edge_case_rows()]
    rows = [
        *training_rows,
        *enumerate(sentences(30, seed=2), start=1000),
        (2000, "never seen w1 w8"),
    ]
    model = train_language_model(
        documents(spark, training_rows), order=order, shard_bytes=60_000
    )
    reference = ReferenceKneserNey([text for _, text in training_rows], order)
    assert model.tokens == reference.unigrams.total()

    scored_df = with_perplexity(documents(spark, rows), model)
    actual_rows = sorted_rows(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    for actual, expected in zip(
        actual_rows,
        in_order((doc_id, *reference.scores(text)) for doc_id, text in rows),
        strict=True,
    ):
        assert actual[0] == expected[0] and actual[1:] == pytest.approx(
            expected[1:], rel=1e-9
        )
    assert_columns_preserved(scored_df)


def test_scores_match_reference_after_two_intermediate_shuffles(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "FAN_OUT", 3)
    rows = [
        *enumerate(sentences(300, seed=1)),
        *((1000 + i, "w1 w1 w1 w1") for i in range(150)),
        (2000, None),
    ]
    model = train_language_model(
        documents(spark, rows).repartition(5), shard_bytes=1_000
    )
    assert model.vocabulary.shards > 3 * 3

    reference = ReferenceKneserNey([text for _, text in rows], 3)
    actual = dict(
        sorted_rows(with_perplexity(documents(spark, rows), model), "doc_id", "score")
    )
    assert actual == pytest.approx(
        {doc_id: reference.scores(text)[-1] for doc_id, text in rows}, rel=1e-9
    )


def test_shuffle_bytes_per_ngram_are_stable_across_shard_counts():
    rng = np.random.default_rng(1)

    def pack_random_chunk(num_shards):
        ngrams = rng.zipf(1.1, (3, 400_000)) % 1_000_000
        keys, indices, counts = np.unique(
            ngram_counts.hash_ngrams(ngrams), return_index=True, return_counts=True
        )
        records = np.vstack([ngrams[:, indices], counts])
        return pa.table(
            ngram_counts._pack_blocks(
                records, keys, ngram_counts._initial_range_count(num_shards)
            )
        )

    def bytes_per_ngram(blocks):
        num_ngrams = sum(
            records.shape[1] for records in ngram_counts._unpack_blocks(blocks["block"])
        )
        return sum(map(len, blocks["block"].to_pylist())) / num_ngrams

    baseline = pack_random_chunk(80)
    chunks = [pack_random_chunk(5_000) for _ in range(20)]
    partition = pa.concat_tables(chunk.slice(0, 1) for chunk in chunks).append_column(
        "lane", [[0] * len(chunks)]
    )
    repacked = pa.table(
        ngram_counts._merge_and_split_blocks(partition, order=3, ranges=5_000)
    )
    assert (
        len(pack_random_chunk(1_000_000)) == len(chunks[0]) == ngram_counts.FAN_OUT
        and len(repacked) == 20
    )
    assert max(
        bytes_per_ngram(chunks[0]), bytes_per_ngram(repacked)
    ) < 1.25 * bytes_per_ngram(baseline)


def test_probabilities_sum_to_one_and_beat_unigram_baseline_on_held_out_text(
    spark, tmp_path
):
    texts = list(sentences(400, seed=1))
    train_language_model(documents(spark, enumerate(texts)), folder=str(tmp_path))
    model = LanguageModel.load(str(tmp_path))
    next_words = [
        *{word for text in texts for word in lower(text).split()},
        "",
        "unknown",
    ]
    for context in ([], ["w0"], ["w0", "w1"], ["w59", "w59"], ["unknown", "w1"]):
        tokens = tokenize(
            pa.array([" ".join([*context, word]) for word in next_words]),
            model.vocabulary,
            3,
        )
        assert token_probabilities(model, tokens)[
            tokens.offsets[:-1] + 3 + len(context)
        ].sum() == pytest.approx(1)

    held_out_df = with_perplexity(
        documents(spark, enumerate(sentences(50, seed=2))), model
    )
    ((score, base_score),) = sorted_rows(held_out_df, "sum(score)", "sum(base_score)")
    assert score > 0.75 * base_score


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(documents(spark, []))
    scored_df = with_perplexity(documents(spark, [(1, "a b")]), model)
    assert sorted_rows(scored_df, "n_tokens", "n_known", "score") == [(3, 0, 0)]
    assert with_perplexity(documents(spark, []), model).collect() == []
