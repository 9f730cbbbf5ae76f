"""Test tokenization, chunking and index structures against pure Python reference implementations."""

import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import factorize, hash_columns, sort_with_indices
from tallyhouse.llm.components import UnionFind
from tallyhouse.llm.fm_index import FMIndex, WaveletTree
from tallyhouse.llm.hash_tables import HashTable, shard_ranges
from tallyhouse.llm.suffix_arrays import SuffixArray
from tallyhouse.llm.tasks import iter_chunk_slices
from tallyhouse.llm.words import LETTERS_AND_DIGITS, hash_words, split_words
from tests.llm.corpus import lower, words_of

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)
symbol_lists = st.lists(st.integers(0, 3), max_size=40)
clustered_integers = st.builds(
    int.__add__, st.sampled_from([0, 2**40, 2**63, 2**64 - 100]), st.integers(0, 99)
)


def listed(words):
    all_words = [
        word.decode()
        for word in words.phrases(np.arange(len(words)), np.arange(len(words)) + 1)
    ]
    return [
        all_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


def count_occurrences(text, pattern):
    return sum(
        text[start : start + len(pattern)] == pattern for start in range(len(text))
    )


@deterministic_settings
@given(
    st.lists(
        st.none() | st.text(" \t\n\x0b\x1c\xa0aZ9_É\U0001f600", max_size=12), max_size=6
    )
)
def test_split_words_matches_regex_tokenization(texts):
    column = pa.array(["before the slice", *texts], pa.string())[1:]
    assert listed(split_words(column)) == [words_of(text) for text in texts]
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)) for text in texts
    ]
    assert listed(split_words(column, LETTERS_AND_DIGITS, lower=True)) == expected


def test_chunking_limits_size_without_splitting_texts():
    texts = pa.array(["a" * 400, None, "b" * 5000, "c", *[""] * 40])
    chunks = list(iter_chunk_slices(texts, 1000))
    assert [
        index for chunk in chunks for index in range(chunk.start, chunk.stop)
    ] == list(range(len(texts)))
    assert chunks[0] == slice(0, 3) and len(chunks) > 3


@deterministic_settings
@given(symbol_lists)
def test_suffix_array_order_lcp_and_maximal_repeats(text):
    suffix_array = SuffixArray(np.array(text, np.int64))
    order = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array.order.tolist() == order
    lcp_lengths = [
        len(commonprefix([text[left:], text[right:]]))
        for left, right in zip(order, order[1:])
    ]
    assert suffix_array.common_prefixes().tolist() == lcp_lengths
    spans = {
        (a, b)
        for a in order
        for b in range(a + 1, len(text) + 1)
        if count_occurrences(text, text[a:b]) > 1
    }
    maximal_repeats = sorted(
        (a, b - a) for a, b in spans if not {(a - 1, b), (a, b + 1)} & spans
    )
    assert list(zip(*suffix_array.maximal_repeats())) == maximal_repeats


@deterministic_settings
@given(symbol_lists, symbol_lists, st.integers(1, 2))
def test_matching_statistics_returns_longest_matches(text, query, min_count):
    text, query = [1, 2, 3, 4, *(symbol + 1 for symbol in text)], [
        symbol + 1 for symbol in query
    ]
    ends = np.arange(1, len(query) + 1)
    lengths, rows = FMIndex(np.array(text)).matching_statistics(
        np.array(query, np.int64), ends, 6, min_count
    )
    for end, length in zip(ends, lengths):
        sizes = range(1, min(end, 6) + 1)
        matching_sizes = [
            size
            for size in sizes
            if count_occurrences(text, query[end - size : end]) >= min_count
        ]
        assert length == max(matching_sizes, default=0)
    matches = [tuple(query[end - length : end]) for end, length in zip(ends, lengths)]
    assert (
        len(set(matches))
        == len(set(zip(lengths, rows)))
        == len(set(zip(matches, rows)))
    )


def test_wavelet_tree_size_is_close_to_entropy():
    sequence = np.unique(
        np.random.default_rng(0).zipf(1.5, 50_000), return_inverse=True
    )[1]
    probs = np.bincount(sequence) / len(sequence)
    bits_per_symbol = WaveletTree(sequence).bits.size / len(sequence)
    assert (
        bits_per_symbol < 1 - (probs * np.log2(probs)).sum() < np.log2(len(probs)) * 0.6
    )


def test_union_find_uses_smallest_member_as_root():
    union_find = UnionFind(8)
    union_find.unite(np.array([7, 6, 5, 2]), np.array([6, 5, 1, 2]))
    union_find.unite(np.array([4, 4]), np.array([7, 3]))
    assert union_find.find(np.arange(8)).tolist() == [0, 1, 2, 1, 1, 1, 1, 1]


def test_hash_table_lookup_matches_only_stored_keys(tmp_path):
    keys = np.sort(np.random.default_rng(0).integers(0, 2**63, 1000, np.uint64))
    values = np.stack([np.arange(1000), np.full(1000, 2**40)])
    table = HashTable(f"file:{tmp_path}", shards=4, width=2)
    shard_slices = dict(shard_ranges(keys, 4))
    for shard in range(4):
        shard_slice = shard_slices.get(shard, slice(0))
        table.write_shard(shard, keys[shard_slice], values[:, shard_slice])
    lookup_keys = np.array([keys[999], 0, keys[3], 2**64 - 1, keys[3]], np.uint64)
    actual = table.look_up(lookup_keys)
    assert actual.T.tolist() == [[999, 2**40], [0, 0], [3, 2**40], [0, 0], [3, 2**40]]


@deterministic_settings
@given(
    st.lists(clustered_integers, max_size=60),
    st.lists(clustered_integers, max_size=20),
    st.integers(1, 3),
)
def test_hash_table_lookup_handles_skewed_keys(
    tmp_path_factory, stored_keys, extra_keys, shards
):
    keys = np.unique(np.array(stored_keys, np.uint64))
    lookup_keys = stored_keys + extra_keys
    table = HashTable(str(tmp_path_factory.mktemp("table")), shards, 1)
    shard_slices = dict(shard_ranges(keys, shards))
    for shard in range(shards):
        shard_slice = shard_slices.get(shard, slice(0))
        table.write_shard(
            shard, keys[shard_slice], np.arange(1, len(keys) + 1)[None, shard_slice]
        )
    expected = {key: value for value, key in enumerate(keys.tolist(), start=1)}
    assert table.look_up(np.array(lookup_keys, np.uint64))[0].tolist() == [
        expected.get(key, 0) for key in lookup_keys
    ]


@deterministic_settings
@given(st.one_of(symbol_lists, st.lists(clustered_integers, max_size=60)))
def test_sort_with_indices_is_stable_and_factorize_matches_numpy(numbers):
    values = np.array(numbers, np.uint64)
    assert list(zip(*sort_with_indices(values))) == sorted(
        (number, index) for index, number in enumerate(numbers)
    )
    for actual, expected in zip(
        factorize(values), np.unique(values, return_index=True, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()


def test_hash_columns_has_no_collisions_for_small_integers():
    columns = np.indices((100, 100, 100)).reshape(3, -1)
    assert len(factorize(hash_columns(columns))[0]) == 100**3
    assert (hash_columns(columns.astype(np.uint32)) == hash_columns(columns)).all()


def test_word_hashes_match_only_for_equal_words_of_any_length():
    words = [
        f"{'a' * before}{char}{'a' * after}"
        for before in range(36)
        for char in "\0aAbé"
        for after in (0, 1, 9)
    ]
    texts = [" ".join(words), None, "", " \n", "\t".join(reversed(words))]
    hashes, offsets = hash_words(pa.array(texts), lower=True)
    expected_words = [words_of(lower(text or "")) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected_words))
    all_words = [word for text in expected_words for word in text]
    assert (
        len(set(all_words))
        == len(set(hashes.tolist()))
        == len(set(zip(all_words, hashes.tolist())))
    )
