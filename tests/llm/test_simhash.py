"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyhouse import SetupError
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_block_masks,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    in_order,
    lower,
    edge_case_rows,
    random_text,
    sorted_rows,
    words_of,
)
from tests.support import LARGE_INPUT_CONF, settings


def fingerprint(text):
    words = words_of(lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_simhash_clusters(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            for index in (merged := groups[left] | groups[right]):
                groups[index] = merged
    component_ids = [
        min({rows[index][0] for index in group} - {None}, default=None)
        for group in groups
    ]
    return in_order(
        zip(
            (doc_id for doc_id, _ in rows),
            (f"{value:X}" for value in fingerprints),
            component_ids,
        )
    )


def test_groups_match_brute_force_when_buckets_are_split(spark):
    near_duplicates = [
        (seed, f"{random_text(0, 250).upper()}\n{random_text(seed, 4 + seed % 12)}")
        for seed in range(1, 200)
    ]
    rows = [
        *near_duplicates,
        (200, "Two words"),
        (201, "two\tWORDS"),
        *edge_case_rows(),
    ]
    expected = reference_simhash_clusters(rows)
    assert len({row[2] for row in expected}) + 40 < len({row[1] for row in expected})
    groups = find_near_duplicate_groups(documents(spark, rows), max_bucket=8)
    assert sorted_rows(groups, "doc_id", "hex(fingerprint)", "component_id") == expected


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_block_masks_cover_any_combination_of_differing_bits(distance):
    masks = build_block_masks(-1, distance)
    for bits in combinations([0, 10, 11, 21, 32, 47, 62, 63], distance):
        assert any(all(mask >> bit & 1 for bit in bits) for mask in masks)


def test_connected_components_resolve_chains_and_hubs_to_min_node(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((500, spoke) for spoke in range(100, 300))]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, target long"
    )
    expected = [(node, -20) for node in range(-19, 20)] + [
        (node, 100) for node in (*range(101, 300), 500)
    ]
    assert sorted_rows(connected_components(edges_df), "node", "target") == in_order(
        expected
    )


def test_keeps_exactly_one_row_per_group(spark):
    text = random_text(1, 80)
    rows = [
        (None, text),
        (7, text),
        *[(3, f" {text}")] * 2,
        (3, "Other"),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert sorted_rows(deduped_df, "doc_id", "text") == in_order(
        [(3, f" {text}"), (3, "Other"), (None, "alone"), (8, None)]
    )
    assert_columns_preserved(deduped_df)


def test_rejects_max_bucket_too_small_for_max_distance(spark):
    with pytest.raises(SetupError):
        find_near_duplicate_groups(documents(spark, []), max_distance=3, max_bucket=7)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_skewed_fingerprint_is_salted(spark, scans):
    rows = [
        (doc_id, random_text(doc_id if doc_id % 3 else 0, 30)) for doc_id in range(150)
    ]
    with settings(
        spark, LARGE_INPUT_CONF | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        scans.start()
        groups = find_near_duplicate_groups(documents(spark, rows))
    assert dict(sorted_rows(groups, "doc_id", "component_id")) == {
        n: n if n % 3 else 0 for n in range(150)
    }
    for key in ("root", "fingerprint"):
        assert any(
            re.search(rf"hashpartitioning\({key}#\w+, _salt", plan)
            for plan, _ in scans.writes
        )
