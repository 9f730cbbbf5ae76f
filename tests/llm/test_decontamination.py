"""Test decontamination against a brute-force reference that checks every window at every position."""

import re

import pytest

from tallyhouse.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    in_order,
    lower,
    edge_case_rows,
    random_text,
    sorted_rows,
)
from tests.support import LARGE_INPUT_CONF, settings

BENCHMARK_TEXT = random_text(1, 20)
BENCHMARK_ITEMS = [
    (9, BENCHMARK_TEXT),
    (9, BENCHMARK_TEXT),
    (10, f"Preface: {BENCHMARK_TEXT}"),
    (11, "Just four short words"),
    (12, "two-words"),
    (13, "Single!"),
    (14, "again " * 14),
    (15, None),
    (16, " ?! "),
    (None, "item without id"),
]


def benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, "x") for item in items], "item_id long, text string, window string"
    )


def tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_contamination(doc_id, text, percent):
    words = tokens(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokens(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        for window in (
            item_words[i : i + 13]
            for i in range(max(len(item_words) - 12, bool(item_words)))
        ):
            shingle_size = min(3, len(window))
            shingles = [
                window[pos : pos + shingle_size]
                for pos in range(len(window) - shingle_size + 1)
            ]
            positions = [pos for pos, word in enumerate(words) if word in window]
            for start in {pos - offset for pos in positions for offset in range(13)}:
                num_matches = sum(
                    words[start + n : start + n + shingle_size] == shingle
                    for n, shingle in enumerate(shingles)
                )
                if 0 <= start <= len(words) - len(
                    window
                ) and 100 * num_matches >= percent * len(shingles):
                    hit_positions |= set(range(start, start + len(window)))
                    item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("percent", [100, 70])
def test_hits_match_brute_force_reference(spark, percent):
    words = BENCHMARK_TEXT.split()
    texts = [
        BENCHMARK_TEXT,
        f"{random_text(2, 30)}\n{',  '.join(words[3:16]).replace('w', 'W')}. {random_text(3, 30)}",
        f"{' '.join(words[:12])} {random_text(4, 30)} {' '.join(words[8:])}",
        " ".join([*words[:10], "changed", *words[11:]]),
        " ".join(words[1:13]),
        f"{' '.join(words[:13])} {random_text(5, 247)}",
        f"{' '.join(words[:13])} {random_text(5, 248)}",
        "just four short",
        "words, TWO words; just four short words single an item without id",
        BENCHMARK_TEXT.replace("é", "É"),
    ]
    rows = [
        *enumerate(texts),
        (0, BENCHMARK_TEXT),
        (None, BENCHMARK_TEXT),
        *edge_case_rows(),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, BENCHMARK_ITEMS),
        ContaminationRules(containment_percent=percent),
    )
    expected = in_order(reference_contamination(*row, percent) for row in rows)
    assert (
        sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )
    if percent == 100:
        assert {(5, 260, 13, True), (6, 261, 13, False)} < {
            (*row[:3], row[4]) for row in expected
        }


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [(1, random_text(2, 50)), (2, None), (None, "fine"), (None, "fine")]
    result_df = drop_contaminated(
        documents(spark, [(1, BENCHMARK_TEXT), (None, BENCHMARK_TEXT), *clean_rows]),
        benchmark(spark, BENCHMARK_ITEMS),
    )
    assert sorted_rows(result_df, "doc_id", "text") == in_order(clean_rows)
    assert_columns_preserved(result_df)


def test_empty_benchmark_yields_no_hits(spark):
    result_df = find_contamination(
        documents(spark, [(1, BENCHMARK_TEXT)]), benchmark(spark, [])
    )
    assert sorted_rows(
        result_df, "n_words", "spans", "item_ids", "n_hit", "contaminated"
    ) == [(20, [], [], 0, False)]


def test_empty_corpus_yields_no_rows(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_skewed_shingle_and_window_keys_are_salted(spark, scans):
    rows = [
        (doc_id, random_text(doc_id + 10, 20) if doc_id % 3 else BENCHMARK_TEXT)
        for doc_id in range(150)
    ]
    with settings(
        spark, LARGE_INPUT_CONF | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        scans.start()
        result_df = find_contamination(
            documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
        )
    assert sorted_rows(result_df, "doc_id", "n_hit") == in_order(
        (doc_id, 20 * (text == BENCHMARK_TEXT)) for doc_id, text in rows
    )
    for key in ("shingle", "window"):
        assert any(
            re.search(rf"hashpartitioning\({key}#\w+, _salt", plan)
            for plan, _ in scans.writes
        )
