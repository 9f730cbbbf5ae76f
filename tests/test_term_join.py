"""Tests for join-based term search, checked against brute-force substring matching."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import review
from tallyhouse.jobs.loading import load_files
from tallyhouse.operators.term_join import candidates, index_terms, with_matched_terms
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.books import EDITS
from tests.support import LARGE_INPUT_CONF, read_csv, settings, terms, txn, values


@pytest.mark.parametrize(
    "changes", [{}, LARGE_INPUT_CONF | {"spark.sql.autoBroadcastJoinThreshold": -1}]
)
def test_each_contained_term_is_matched_exactly_once(spark, changes):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aab \n.é\U0001f600", k=rng.randrange(60)))
        for _ in range(200)
    ]
    texts += [None, "", "ab" * 20_000 + "end", *["one crowded text"] * 100]
    slices = [
        (rng.choice(texts[:200]), rng.randrange(30), rng.randrange(35))
        for _ in range(600)
    ]
    patterns = [
        text[start : start + size] + rng.choice(["", "", "b"])
        for text, start, size in slices
    ] + ["bend", "crowd"]
    texts_df = materialize(
        spark.createDataFrame(pa.table({"row_no": range(len(texts)), "text": texts}))
    )
    terms_df = materialize(
        spark.createDataFrame(
            pa.table({"line_no": range(len(patterns)), "term": patterns})
        )
    )
    with settings(spark, changes):
        matched_df = with_matched_terms(
            texts_df,
            F.col("text"),
            terms_df,
            lines=F.sort_array(F.collect_list("line_no")),
        )
        assert [lines for _, lines in values(matched_df, "row_no", "lines")] == [
            [
                line_no
                for line_no, term in enumerate(patterns)
                if term and term in (text or "")
            ]
            or None
            for text in texts
        ]


def test_terms_with_common_prefix_produce_few_candidates(spark):
    terms_df = spark.range(5_000).selectExpr(
        "format_string('corner market no %05d', id) as term"
    )
    texts_df = spark.range(500).selectExpr(
        "id as _text_no", "format_string('pos corner market no %05d x', id) as _text"
    )
    assert (
        500 <= candidates(texts_df, materialize(index_terms(terms_df))).count() <= 1_000
    )


def test_search_and_review_batch_handle_200k_terms(make_books):
    lines = [f" Shop {number}. " for number in range(200_000, 0, -1)] + [
        "# 7.",
        "shop 7.",
        None,
    ]
    rows = [
        txn("a", merchant="SHOP 7.", notes="shop 199999. # 7."),
        txn("b", merchant="My shop 12. Ltd"),
    ]
    books = make_books(
        ledger_rows=[*rows, txn("c", merchant="Shop 0.")],
        term_lines=terms(patterns=lines, merchants=lines),
    )
    job = review.search_ledger(books)
    assert job.figures == {"patterns": 200_002, "matches": 2}
    assert values(job.rows, "matched_patterns") == [
        "Shop 12.",
        "Shop 199999. | Shop 7. | # 7. | shop 7.",
    ]
    for exact, expected in ((False, ["a", "b"]), (True, ["a"])):
        assert (
            values(
                review.build_review_batch(books, scan="ledger", exact=exact).rows,
                "txn_id",
            )
            == expected
        )


def test_merchant_recognition_writes_loadable_edit_file(make_books):
    name_pairs = [
        ("Tea", "TEA ROOM"),
        ("tea room ", "x"),
        ("Tea Room", None),
        ("Tea Room", " "),
        ("Oo", "STEAM ROOM"),
    ]
    rows = [
        txn("t", merchant=merchant, raw_name=raw_name, household_id=2)
        for merchant, raw_name in name_pairs
    ]
    books = make_books(
        ledger_rows=[
            *rows,
            *(
                txn(txn_id, merchant=" ", raw_name="tea room 7")
                for txn_id in (" a", None)
            ),
        ]
    )
    job = review.recognise_merchants(books)
    assert job.figures == {
        "names": 2,
        "unmatched": 1,
        "fill": 2,
        "agrees": 1,
        "differs": 1,
    }
    assert values(
        job.rows, "row_no", "match_count", "proposed_merchant", "verdict"
    ) == [
        (1, 2, "Tea Room", "agrees"),
        (2, 0, None, "unmatched"),
        (5, 1, "Tea", "differs"),
        (6, 2, "Tea Room", "fill"),
        (7, 2, "Tea Room", "fill"),
    ]
    assert [
        row["raw_name"] for row in read_csv(job.written["merchants/differing.csv"])
    ] == ["STEAM ROOM"]
    edits_df = load_files(
        books, table=EDITS, paths=[job.written["merchants/edits.csv"]]
    ).rows
    assert values(edits_df, "household_id", "txn_id", "present", "merchant") == [
        (1, "a", ["merchant"], "Tea Room")
    ]
