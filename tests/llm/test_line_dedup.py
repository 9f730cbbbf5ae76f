"""Tests for line deduplication against a pure-Python reference implementation."""

import re
from collections import defaultdict

from tallyhouse.llm.line_dedup import drop_common_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_columns_preserved,
    documents,
    in_order,
    lower,
    edge_case_rows,
    random_text,
    sorted_rows,
)
from tests.support import LARGE_INPUT_CONF, settings


def reference_line_dedup(rows):
    def normalize(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_line_dedup_matches_reference(spark):
    footer = "All rights reserved by nobody É " * 2
    long_enough = "é" * 40
    too_short = "é" * 39
    too_rare = "z" * 45
    rows = [
        *(
            (
                n,
                f"{random_text(n, 9)}\n \t{footer}\r\n\n{long_enough}\n{too_short}\n{lower(footer)}\n",
            )
            for n in range(5)
        ),
        *((n, f"{too_rare}\n{too_rare}") for n in (10, 10, 11, 12, 13)),
        (-1, footer),
        (None, footer),
        (-2, footer.lower()),
        (-3, f"\xa0{footer}"),
        *edge_case_rows(),
    ]
    expected = in_order(reference_line_dedup(rows))
    assert (-1, "", 1, 1) in expected and (
        0,
        f"{random_text(0, 9)}\n\n{too_short}\n",
        7,
        3,
    ) in expected
    deduped_df = drop_common_lines(
        documents(spark, rows, [*CONFLICTING_COLUMNS, "N_Lines"])
    )
    assert sorted_rows(deduped_df, "doc_id", "text", "n_lines", "n_dropped") == expected
    assert_columns_preserved(deduped_df)


def test_skewed_line_hash_is_salted(spark, scans):
    rows = [
        (doc_id, random_text(doc_id if doc_id % 3 else 0, 12)) for doc_id in range(150)
    ]
    with settings(
        spark, LARGE_INPUT_CONF | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        scans.start()
        deduped_df = drop_common_lines(documents(spark, rows))
    assert sorted_rows(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == in_order(reference_line_dedup(rows))
    assert any(
        re.search(r"hashpartitioning\(hash#\w+, _salt", plan)
        for plan, _ in scans.writes
    )
