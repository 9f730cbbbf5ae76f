"""Tests for undoing an edit batch, the realised savings report, and metrics collected during writes."""

from tallyhouse import Books
from tallyhouse.jobs import edits, exports, reports
from tallyhouse.jobs.loading import load_files
from tallyhouse.jobs.outputs import Outputs
from tallyhouse.sources.books import EDITS, LEDGER
from tests.support import (
    ack,
    categories,
    edit,
    page,
    read_csv,
    result,
    tags,
    txn,
    values,
)


def test_undo_generates_valid_edits_for_only_the_reverted_fields(spark, make_books):
    books = make_books(
        ledger_rows=[
            txn("a", merchant="Stale"),
            txn(" a", tags="", amount="ten"),
            txn("b", category="Gone"),
        ],
        edit_rows=[
            edit(
                "a",
                2,
                merchant="Superseded",
                txn_date="1/15/26",
                notes="new",
                hidden=" ",
            ),
            edit("a", 2, merchant="New", tags="Work", amount="1"),
            edit("b", 2, category="Groceries", needs_review="y"),
            edit("lost", 2, merchant=""),
            edit("a", 1, merchant="Earlier"),
            edit("a", 3, merchant="Never delivered"),
        ],
        delivery_acks=[ack(edit_no) for edit_no in (1, 2, 2, 3, 4, 5)],
        category_records=categories(Food=["Groceries"]),
        tag_records=tags("Work"),
    )
    job = edits.undo_last_batch(books)
    assert values(
        job.rows,
        "txn_id",
        "field",
        "edit_no",
        "new_value",
        "old_value",
        "old_source",
        "verdict",
    ) == [
        ("a", "amount", 2, "1", "ten", "ledger", "stuck"),
        ("a", "merchant", 2, "New", "Earlier", "edit", "undo"),
        ("a", "notes", 1, "new", None, "ledger", "stuck"),
        ("a", "tags", 2, "Work", None, "ledger", "undo"),
        ("a", "txn_date", 1, "1/15/26", "2026-01-15", "ledger", "unchanged"),
        ("b", "category", 3, "Groceries", "Gone", "ledger", "stuck"),
        ("b", "needs_review", 3, "y", "False", "ledger", "undo"),
        ("lost", "merchant", 4, None, None, "none", "unknown"),
    ]
    assert job.figures == {"unknown": 1, "unchanged": 1, "stuck": 3, "undo": 3}
    assert len(read_csv(job.written["undo/repair_by_hand.csv"])) == 4 and not {
        LEDGER,
        EDITS,
    } & set(job.written)

    sandbox = Books(spark, books)
    load_files(sandbox, table=EDITS, paths=[job.written["undo/edits.csv"]])
    assert values(
        edits.plan_edits(sandbox).rows,
        "txn_id",
        "set_fields",
        "merchant",
        "tag_ids",
        "needs_review",
    ) == [
        ("a", "merchant,tags", "Earlier", [], None),
        ("b", "needs_review", None, None, False),
    ]


def test_realised_savings_compares_actual_and_expected_cost_per_series(make_books):
    prices = {
        "Ended": (10, 0),
        "Cheaper": (10, 8),
        "Dearer": (10, 11),
        "Steady": (10, 10),
        "Fresh": (0, 20),
    }
    rows = [
        txn("t", merchant=merchant, txn_date=f"{year}-{month}-15", amount=f"-{price}")
        for merchant, prices_by_year in prices.items()
        for year, price in zip((2024, 2025), prices_by_year)
        for month in range(1, 13)
    ]
    books = make_books(
        ledger_rows=rows, category_records=categories(Food=["Groceries"])
    )
    job = reports.realised_savings_report(books, terms=["food"])
    assert values(
        job.rows,
        "merchant",
        "string(review_date)",
        "annual_then",
        "spent_since",
        "saved",
        "outcome",
    ) == [
        ("Cheaper", "2024-12-15", 120, 96, 24, "lower"),
        ("Dearer", "2024-12-15", 120, 132, -12, "higher"),
        ("Ended", "2024-12-15", 120, 0, 120, "stopped"),
        ("Fresh", "2024-12-15", None, 240, None, "new"),
        ("Steady", "2024-12-15", 120, 120, 0, "same"),
    ]
    outcomes = read_csv(job.written["realised_savings/outcomes"])
    assert [row["saved"] for row in outcomes] == [
        "-12.00",
        "24.00",
        "",
        "0.00",
        "120.00",
    ]


def test_metrics_count_each_row_once_for_sorted_empty_and_skipped_writes(
    spark, make_books
):
    books = make_books()
    df = spark.range(0, 100, 1, 4).orderBy("id", ascending=False)
    for _ in range(2):
        with Outputs(books, "once") as writer:
            writer.write("sorted", df, "csv", total="sum(id)")
            writer.patch("nothing", df.filter("id < 0"), none="count(*)")
            writer.keep(df.limit(0), empty="count(*)")
        assert writer.figures == {"total": 4950, "none": 0, "empty": 0}


def test_refresh_and_export_compute_metrics_without_extra_spark_jobs(
    spark, make_books, monkeypatch
):
    pages = [
        page([result("a"), result("b", needsReview=False)], pull_kind)
        for pull_kind in ("full", "unreviewed")
    ]
    books = make_books(
        ledger_rows=[txn("a")], export_pages=[*pages, page("timed out", "full")]
    )
    monkeypatch.setattr(type(spark.range(0)), "collect", None)
    assert exports.refresh_unreviewed(books).figures == {
        "updated": 1,
        "appended": 1,
        "queued": 2,
    }
    assert exports.export_transactions(books).figures == {
        "total": 2,
        "unreviewed": 1,
        "unreadable_pages": 1,
    }
