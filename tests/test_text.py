"""Tests for string trimming, splitting and matching, checked against plain Python equivalents."""

import random
from fnmatch import fnmatchcase

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import text
from tallyhouse.functions.matching import (
    matches_any,
    matches_any_regex,
    name_regex,
    wildcard_regex,
)
from tests.support import evaluate_expression


def random_texts(alphabet, count, longest=6, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_whitespace_constant_covers_all_unicode_whitespace():
    separators = "\x1c\x1d\x1e\x1f"
    assert set(text.WHITE_SPACE) == {
        char for char in map(chr, range(0x10000)) if char.isspace()
    } - set(separators)


def test_trim_whitespace(spark):
    texts = random_texts(
        text.WHITE_SPACE + "a!~\x00\x7fé🍕\N{ZERO WIDTH SPACE}" * 3, 3000
    )
    trimmed = text.trim_whitespace("text")
    assert evaluate_expression(spark, [*texts, None], trimmed) == [
        *(s.strip(text.WHITE_SPACE) for s in texts),
        None,
    ]


def test_split_tags(spark):
    texts = random_texts("aA,, \t\xa0", 2000, longest=10)
    expected = [[tag.strip() for tag in s.split(",") if tag.strip()] for s in texts]
    assert evaluate_expression(spark, [*texts, None], text.split_tags("text")) == [
        *expected,
        [],
    ]


def test_tag_deduplication_keeps_first_spelling(spark):
    distinct = text.deduplicate_ignore_case(text.split_tags("text"))
    assert evaluate_expression(
        spark, ["Work, work,,Trip,WORK", "été,ÉTÉ"], distinct
    ) == [["Work", "Trip"], ["été"]]


def test_title_case_capitalizes_after_any_non_letter(spark):
    texts = ["LONG-term debt", "tier2plan", "o'clock  été", "", "12"]
    assert evaluate_expression(spark, texts, text.title_case("text")) == [
        s.title() for s in texts
    ]


def test_trigrams_use_code_points(spark):
    assert evaluate_expression(spark, ["a🍕bc", "aaaaa"], text.trigrams("text")) == [
        ["a🍕b", "🍕bc"],
        ["aaa"],
    ]


@pytest.mark.parametrize("exact", [False, True])
@pytest.mark.parametrize("case_sensitive", [False, True])
def test_terms_are_matched_literally(spark, exact, case_sensitive):
    alphabet = "abAé🍕 %_.*(\\"
    texts = random_texts(alphabet, 3000, longest=4)
    terms = [
        term
        for term in random_texts(alphabet, 60, longest=3, seed=1)
        if len(term.strip()) != 1
    ]

    def normalize(value):
        return value.strip() if case_sensitive else value.strip().lower()

    match_keys = [normalize(term) for term in terms if normalize(term)]
    expected = [
        (
            normalize(s) in match_keys
            if exact
            else any(term in normalize(s) for term in match_keys)
        )
        for s in texts
    ]
    matches = matches_any("text", terms, exact=exact, case_sensitive=case_sensitive)
    assert evaluate_expression(spark, [*texts, None], matches) == [*expected, False]


def test_blank_terms_match_nothing(spark):
    assert (
        evaluate_expression(spark, ["", "a", None], matches_any("text", [" "]))
        == [False] * 3
    )


def test_wildcards_are_consistent_with_fnmatch(spark):
    texts = random_texts("abc-]![^\\", 300, longest=3)
    edge_cases = [
        "[]a]*",
        "[!]a]*",
        "[c-a]*",
        "[!c-a]*",
        "[a-]?",
        "[^a]*",
        "[[a]*",
        "[!]*",
        "*a*b*",
        "[a-c]",
        "[a&&b]*",
    ]
    terms = edge_cases + [
        term for term in random_texts("abc**?[[]]!-", 150, seed=2) if term
    ]
    actual = evaluate_expression(
        spark,
        texts,
        F.array(*[matches_any_regex("text", [wildcard_regex(term)]) for term in terms]),
    )
    for value, matches in zip(texts, actual):
        expected = [
            fnmatchcase(value, term) if {"*", "?"} & set(term) else term in value
            for term in terms
        ]
        assert dict(zip(terms, matches)) == dict(zip(terms, expected)), value


def test_name_regex_matches_full_name_ignoring_case_and_spacing(spark):
    matches_name = matches_any_regex("text", [name_regex(" getting   AROUND")])
    assert evaluate_expression(
        spark, ["Getting\tAround ", "Getting Around Town"], matches_name
    ) == [True, False]
