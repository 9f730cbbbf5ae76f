"""Test collocation mining against a reference that counts the n-grams of each length independently."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse import SetupError
from tallyhouse.llm.collocations import (
    PhraseRules,
    count_phrases,
    mine_collocations,
    score_phrases,
)
from tests.llm.corpus import in_order, lower, edge_case_rows, sorted_rows
from tests.support import LARGE_INPUT_CONF, settings

RESULT_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "total_words",
    "score",
)


def make_corpus_df(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(
        3
    )
    return df.withColumns(
        {
            name: F.lit(name)
            for name in ("count", "word", "piece", "lot", "phrase", "w0")
        }
    )


def sample_rows():
    rng = random.Random(0)
    fragments = [
        "New York",
        "new york city",
        "É é",
        "a",
        "b",
        "b\tb",
        "z\xa0z",
        "\U0001f600 ～",
        *",.\n\x0b?",
        "  ",
    ]
    texts = [
        " ".join(
            rng.choice([*fragments, f"rare{rng.randrange(300)}"]) for _ in range(60)
        )
        for _ in range(60)
    ]
    rows = [
        (doc_id, text, rng.choice(["en", "de", None, "und"]))
        for doc_id, text in enumerate(texts)
    ]
    return rows + rows[:5] + [(doc_id, text, "xx") for doc_id, text in edge_case_rows()]


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    counts[lang or "und", tuple(words[start : start + size])] += 1
    return counts


def reference_collocations(rows, rules, top):
    counts = reference_ngram_counts(rows, rules.max_words)
    scored = []
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= rules.min_count
    }
    for (lang, words), count in candidates.items():
        containing_counts = [
            other_count
            for (other_lang, other_words), other_count in candidates.items()
            if other_lang == lang
            and other_words != words
            and f" {' '.join(words)} " in f" {' '.join(other_words)} "
        ]
        if 100 * max(containing_counts, default=-1) < rules.absorbed_percent * count:
            split_counts = [
                (counts[lang, words[:split]], counts[lang, words[split:]])
                for split in range(1, len(words))
            ]
            left, right = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            scored.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    left,
                    right,
                    2_000_000 * count // (left + right),
                )
            )
    ranks, expected = Counter(), []
    for lang, phrase, *stats, score in sorted(
        scored, key=lambda row: (-row[5], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top:
            expected.append(
                (lang, ranks[lang], phrase, *stats, counts[lang, ()], score)
            )
    return in_order(expected)


@pytest.mark.parametrize(
    "rules, top",
    [(PhraseRules(min_count=3), 150), (PhraseRules(max_words=2, min_count=5), 30)],
)
def test_top_phrases_match_reference(spark, rules, top):
    rows = sample_rows()
    expected = reference_collocations(rows, rules, top)
    assert len(expected) > top
    assert (
        sorted_rows(
            mine_collocations(make_corpus_df(spark, rows), rules, top=top),
            *RESULT_COLUMNS,
        )
        == expected
    )


@pytest.mark.parametrize("words_per_task", [2_000, 4_000])
def test_splitting_skewed_words_across_tasks_preserves_counts(spark, words_per_task):
    rng = random.Random(1)
    rules = PhraseRules(max_words=5, min_count=3, words_per_task=words_per_task)
    texts = (
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(60))
        for _ in range(300)
    )
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    counts = reference_ngram_counts(rows, rules.max_words)
    expected = in_order(
        (lang, " ".join(words), count)
        for (lang, words), count in counts.items()
        if count >= 3
    )
    assert counts["en", ("w1",)] > words_per_task
    with settings(
        spark, LARGE_INPUT_CONF | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert (
            sorted_rows(count_phrases(make_corpus_df(spark, rows), rules), "*")
            == expected
        )


def test_scores_are_exact_beyond_64_bits_and_use_first_lowest_scoring_split(spark):
    large_count = 2**62
    frequencies = {
        "": 2 * large_count - 1,
        "a": large_count,
        "b": large_count + 1,
        "c": large_count + 2,
        "a b": large_count,
        "b c": large_count,
    }
    frequencies |= {
        "a b c": large_count // 2,
        "x": 50,
        "y": 51,
        "z": 51,
        "x y": 50,
        "y z": 51,
        "x y z": 40,
    }
    counts_df = spark.createDataFrame(
        [("en", *item) for item in frequencies.items()], ["lang", "phrase", "count"]
    )
    assert sorted_rows(score_phrases(counts_df), "phrase", "score", "cut") == [
        ("a b c", 499_999, 2),
        ("a b", 999_999, 1),
        ("b c", 999_999, 1),
        ("x y z", 792_079, 1),
        ("y z", 1_000_000, 1),
    ]


def test_lead_windows_are_counted_once_and_rolled_up(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    count_phrases(make_corpus_df(spark, [(1, "a b " * 40, "en")]))
    (window_plan,) = (plan for plan in plans if "lead(" in plan)
    operators = re.findall(
        r"Exchange|Expand|partial_count|Window(?= )|posexplode", window_plan
    )[::-1]
    assert operators == [
        "Exchange",
        "posexplode",
        "Window",
        "Exchange",
        "partial_count",
        "Exchange",
        "Expand",
        "Exchange",
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "en"), (2, "", None), (None, "too rare", "en")]]
)
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert (
        sorted_rows(mine_collocations(make_corpus_df(spark, rows)), *RESULT_COLUMNS)
        == []
    )


def test_rejects_max_words_below_two():
    with pytest.raises(SetupError):
        PhraseRules(max_words=1)
