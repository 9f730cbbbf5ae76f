"""Tests for the review batch, row copy and ledger search jobs."""

import pytest

from tallyhouse import Books, EmptySelectionError, MissingColumnsError, SetupError
from tallyhouse.jobs import review
from tallyhouse.sources.books import QUEUE
from tests.support import categories, read_csv, terms, txn, values, write_table


@pytest.fixture
def books(make_books):
    return make_books(
        review_queue=[
            txn("a", merchant="Tea House"),
            txn("b", merchant="Zed Coffee"),
            txn("c", merchant="zed coffee", account="Store Card"),
            txn("d", merchant="Coffee"),
            txn("e", merchant="Other", account="Store Card", household_id=0),
            txn(" ", merchant="Coffee"),
        ],
        term_lines=terms(
            merchants=["# drinks", "Coffee"],
            accounts=["store"],
            categories=["# none yet"],
        ),
    )


def read_staged_ids(job):
    return [row["Transaction ID"] for row in read_csv(job.written[review.BATCH_FILE])]


def test_batch_is_written_in_review_order(books):
    job = review.build_review_batch(books)
    assert read_staged_ids(job) == ["e", "b", "c", "d"]
    hits = {"merchant_hits": 3, "account_hits": 2, "category_hits": 0, "group_hits": 0}
    assert job.figures == {
        "rows_scanned": 6,
        "rows_selected": 4,
        "rows_written": 4,
        **hits,
    }


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"exact": True}, ["d"]),
        ({"case_sensitive": True}, ["d", "b"]),
        ({"terms": ["TEA"]}, ["a"]),
    ],
)
def test_matching_options(books, options, expected):
    assert (
        read_staged_ids(
            review.build_review_batch(books, filter_type=["merchants"], **options)
        )
        == expected
    )


def test_dry_run_writes_nothing(books):
    job = review.build_review_batch(books, dry_run=True)
    assert (job.figures["rows_selected"], job.figures["rows_written"], job.written) == (
        4,
        0,
        {},
    )
    assert review.read_batch(books) is None


def test_append_skips_staged_ids_and_overwrite_replaces_them(books):
    first_job = review.build_review_batch(
        books, filter_type=["accounts"], write_mode="append"
    )
    assert (
        review.build_review_batch(books, write_mode="append").figures["rows_written"]
        == 2
    )
    assert (
        review.build_review_batch(books, write_mode="append").figures["rows_written"]
        == 0
    )
    assert read_staged_ids(first_job) == ["e", "c"]
    stored_rows = values(
        review.read_batch(books), "household_id", "pos", "run_no", "txn_id"
    )
    assert stored_rows == [
        (0, 1, 1, "e"),
        (1, 1, 1, "c"),
        (1, 2, 2, "d"),
        (1, 3, 2, "b"),
    ]
    review.build_review_batch(books, filter_type=["merchants"], exact=True)
    assert values(review.read_batch(books), "txn_id") == ["d"]


def test_empty_run_increments_run_number(books):
    review.build_review_batch(books, terms=["no such thing"])
    review.build_review_batch(books, terms=["tea"], write_mode="append")
    assert values(review.read_batch(books), "run_no", "pos", "txn_id") == [(2, 1, "a")]


def test_filter_requires_terms_and_valid_type(books):
    with pytest.raises(EmptySelectionError):
        review.build_review_batch(books, filter_type=["categories", "groups"])
    with pytest.raises(SetupError, match="shops"):
        review.build_review_batch(books, filter_type=["shops"])


def test_only_filtered_columns_are_required(spark, books, tmp_path):
    write_table(
        tmp_path / "queue.parquet",
        QUEUE,
        [txn("a", merchant="Coffee")],
        without=["account", "category"],
    )
    narrow_books = Books(
        spark, books, locations={QUEUE: str(tmp_path / "queue.parquet")}
    )
    assert (
        review.build_review_batch(narrow_books, filter_type=["merchants"]).figures[
            "rows_written"
        ]
        == 1
    )
    with pytest.raises(MissingColumnsError, match="account$"):
        review.build_review_batch(narrow_books)


def test_group_column_overrides_lookup_even_when_blank(make_books):
    books = make_books(
        ledger_rows=[
            txn("own", category="Rent", Group="Food"),
            txn("blank", category="Groceries", Group=""),
        ],
        category_records=categories(Food=["Groceries"]),
        term_lines=terms(groups=["food"]),
    )
    assert read_staged_ids(review.build_review_batch(books, scan="ledger")) == ["own"]


def test_rows_are_copied_in_request_order(make_books):
    books = make_books(
        ledger_rows=[txn("a"), txn("b"), txn("theirs", household_id=2)],
        id_requests=[{"id_list": " ,; "}],
    )
    with pytest.raises(EmptySelectionError):
        review.copy_requested_rows(books)
    job = review.copy_requested_rows(books, ids=["b;theirs", "a, b"], household_id=1)
    assert read_staged_ids(job) == ["b", "a"]
    assert [
        row["requested_id"] for row in read_csv(job.written["missing_ids.csv"])
    ] == ["theirs"]
    assert job.figures == {"requested": 3, "copied": 2, "missing": 1}


def test_search_covers_all_columns_without_truncation(make_books):
    books = make_books(
        ledger_rows=[
            txn("a", notes="x" * 50_000 + "Refund"),
            txn("b", receipt="refund #12"),
            txn("c"),
        ]
    )
    with pytest.raises(EmptySelectionError):
        review.search_ledger(books)
    job = review.search_ledger(books, patterns=["#12", "refund"])
    matches = read_csv(job.written["pattern_matches.csv"])
    assert list(matches[0])[2:4] == ["Matched Patterns", "Transaction ID"]
    assert [row["Matched Patterns"] for row in matches] == ["refund", "#12 | refund"]
    assert job.figures == {"patterns": 2, "matches": 2}
    assert values(
        review.search_ledger(books, patterns=["Refund"], case_sensitive=True).rows,
        "txn_id",
    ) == ["a"]


def test_search_handles_large_pattern_list(make_books):
    books = make_books(
        ledger_rows=[
            txn("a", notes="Order 123."),
            txn("b", notes="Order 1234."),
            txn("c"),
        ]
    )
    job = review.search_ledger(
        books, patterns=[f"order {number}." for number in range(1000)]
    )
    assert values(job.rows, "txn_id", "matched_patterns") == [("a", "order 123.")]
