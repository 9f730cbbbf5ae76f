"""Stress tests for name similarity, alias clustering, rename chains, greedy term cover and transfer matching."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs.review import propose_merchant_terms
from tallyhouse.operators.merchants.aliases import connected_components
from tallyhouse.operators.merchants.renames import resolve_rename_rules
from tallyhouse.operators.merchants.similarity import find_similar_names
from tallyhouse.plans.review import review_term_cover
from tallyhouse.sources.books import CATEGORIES
from tests.support import categories, read_text, txn, values


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_similar_names_match_brute_force_across_name_lengths(make_books, threshold):
    rng = random.Random(0)
    names = {"aaa", "aaaa", "abab", "baba", "abc", "abcd"}
    for length in (4, 6, 9, 12, 20, 46, 47, 48, 65, 66, 67, 90, 300):
        base = "".join(rng.choices("abcdefghijkl", k=length))
        names |= {
            base,
            *(
                base[: round(length * fraction)]
                for fraction in (0.5, 0.69, 0.72, 0.75, 0.9)
            ),
        }
        names |= {
            base[:pos] + "🍕" + base[pos:] for pos in rng.choices(range(length), k=3)
        }
    trigrams = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in names
        if len(name) >= 3
    }
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    ]
    ledger_df = make_books(
        ledger_rows=[txn("t", merchant=name) for name in names]
    ).ledger()
    actual = values(
        find_similar_names(ledger_df, threshold), "name_a", "name_b", "similarity"
    )
    assert actual == [pair for pair in scored_pairs if pair[2] >= threshold]


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    graphs = {
        "chain": [(node, node + 1) for node in range(500)],
        "star": [(0, node) for node in range(1, 300)],
        "ring": [(node, (node + 1) % 7) for node in range(7)],
    }
    edges = [
        (f"{graph} {a:03}", f"{graph} {b:03}")
        for graph, graph_edges in graphs.items()
        for a, b in graph_edges
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    sizes = Counter(values(components_df, "split(node, ' ')[0]", "component"))
    assert sorted((graph, size) for (graph, _), size in sizes.items()) == [
        ("chain", 501),
        ("ring", 7),
        ("star", 300),
    ]
    assert len({component for _, component in sizes}) == 3


def test_resolves_long_rename_chains_and_detects_cycles(spark):
    chain = [(1, f"n{step}", f"n{step + 1}") for step in range(300)]
    cycle = [(2, "n0", "n1"), (2, "n1", "n2"), (2, "n2", "n3"), (2, "n3", "n1")]
    resolved_df = resolve_rename_rules(
        spark.createDataFrame(
            chain + cycle, "household_id bigint, old_name string, next_name string"
        )
    )
    expected = [(1, f"n{step}", "n300", 300 - step, False) for step in range(300)]
    expected += [(2, old_name, None, None, True) for _, old_name, _ in cycle]
    assert values(
        resolved_df, "household_id", "old_name", "final_name", "hops", "looped"
    ) == sorted(expected)


def reference_greedy_cover(merchants):
    uncovered_rows = [
        set(re.findall(r"[^\W\d_]{3,}", (merchant or "").lower()))
        for merchant in merchants
    ]
    selected_terms = []
    while len(selected_terms) < 20 and (
        counts := Counter(word for words in uncovered_rows for word in words)
    ):
        term = min(counts, key=lambda word: (-counts[word], word))
        uncovered_rows = [words for words in uncovered_rows if term not in words]
        selected_terms.append(
            (len(selected_terms) + 1, term, counts[term], len(uncovered_rows))
        )
    return selected_terms


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_term_cover_matches_greedy_reference(spark, request, folder):
    folder = request.getfixturevalue(folder)
    terms_df = review_term_cover(spark, folder)
    assert values(terms_df, *terms_df.columns) == reference_greedy_cover(
        pq.read_table(f"{folder}/review_queue.parquet")["merchant"].to_pylist()
    )


def test_term_cover_with_many_overlapping_and_tied_words(make_books):
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdé", k=3)) for _ in range(60)]
    merchants = [" ".join(rng.choices(words, k=rng.randint(0, 6))) for _ in range(200)]
    job = propose_merchant_terms(
        make_books(review_queue=[txn("t", merchant=merchant) for merchant in merchants])
    )
    expected = reference_greedy_cover(merchants)
    assert values(job.rows, *job.rows.columns) == expected
    assert read_text(job.written["proposed_merchants.txt"]).splitlines() == [
        row[1] for row in expected
    ]
