"""Tests for repeated file loads and edit runs on tables shared by multiple households."""

import pytest

from tallyhouse import Books, MissingColumnsError
from tallyhouse.jobs import edits, exports, intake, reports, upkeep
from tallyhouse.jobs.edit_rounds import run_edit_round
from tallyhouse.jobs.loading import load_files
from tallyhouse.sources.books import ACKS, EDITS, LEDGER, QUEUE
from tallyhouse.sources.stored import VersionedTable
from tests.support import (
    ack,
    edit,
    page,
    result,
    saved,
    txn,
    user_column_sql,
    make_upload,
    values,
    write_table,
)
from tests.worked_examples import WORKED_EXAMPLES

CORE_HEADER = "Transaction ID,Date,Amount,Category"


def test_second_edit_file_does_not_inherit_acks(spark, make_books, tmp_path):
    books = make_books(ledger_rows=[txn("a")])
    write_table(tmp_path / "answers.parquet", ACKS, [ack(1)])
    books_with_acks = Books(
        spark, books.source, books.home, {ACKS: str(tmp_path / "answers.parquet")}
    )

    load_files(
        books,
        table=EDITS,
        paths=[saved(tmp_path / "1" / "first.csv", "id,Merchant\na,Sent")],
    )
    edits.apply_edits(books_with_acks, dry_run=False, update_local=True)
    load_files(
        books, table=EDITS, paths=[saved(tmp_path / "1" / "empty.csv", "id,Merchant")]
    )
    load_files(
        books,
        table=EDITS,
        paths=[saved(tmp_path / "1" / "second.csv", "id,Merchant\na,Unsent")],
    )

    assert values(edits.build_outbox(books_with_acks).rows, "edit_no", "payload") == [
        (2, '{"merchant":"Unsent"}')
    ]
    assert values(
        edits.apply_edits(books_with_acks, dry_run=False).rows, "merchant"
    ) == ["Sent"]


def test_edit_file_ingestion_is_idempotent(make_books):
    books = make_books(
        ledger_rows=[txn("a")],
        uploaded_files=[make_upload("id,Amount\na,1\na,ten", "edits")],
    )
    for _ in range(2):
        assert run_edit_round(books).figures == {
            "rejected": 1,
            "delivered": 0,
            "owed": 1,
        }


def test_loading_one_household_preserves_other_households_and_extra_columns(
    make_books, tmp_path
):
    books = make_books(ledger_rows=[txn("stale"), txn("theirs", household_id=2)])
    path = saved(
        tmp_path / "all.csv", f"{CORE_HEADER},A.b,Receipt\nnew,,,,first,second"
    )
    load_files(books, table=LEDGER, paths=[path], household_id=1)
    assert values(
        books.ledger(), "row_no", "household_id", "txn_id", "user_columns"
    ) == [
        (2, 2, "theirs", None),
        (3, 1, "new", [(5, "A.b", "first"), (6, "Receipt", "second")]),
    ]
    job = upkeep.reload_ledgers(books, paths=[path], household_id=1)
    assert job.figures == {
        "households_replaced": 1,
        "households_kept": 1,
        "rows_loaded": 1,
    }
    assert values(books.ledger(), "txn_id", user_column_sql("A.b")) == [
        ("new", "first"),
        ("theirs", None),
    ]


@pytest.mark.parametrize(
    "job",
    [
        lambda books: edits.apply_edits(books, dry_run=False, update_local=True),
        lambda books: edits.apply_raw_id_edits(books, dry_run=False, update_local=True),
        exports.refresh_unreviewed,
    ],
)
def test_failed_ledger_write_leaves_queue_unchanged(make_books, monkeypatch, job):
    queued_row = txn("a", needs_review="y")
    original_replace = VersionedTable.replace
    books = make_books(
        ledger_rows=[queued_row],
        review_queue=[queued_row],
        edit_rows=[edit("a", needs_review="n")],
        delivery_acks=[ack(1)],
        export_pages=[page([result("b")])],
    )

    def fail_on_ledger_write(table, *args):
        if table.folder.endswith(LEDGER):
            raise OSError("the disk is full")
        return original_replace(table, *args)

    monkeypatch.setattr(VersionedTable, "replace", fail_on_ledger_write)
    with pytest.raises(OSError):
        job(books)
    assert not books.stored(QUEUE).current()


def test_legacy_edit_files_accept_either_header_style_but_require_id_and_review_columns(
    make_books, tmp_path
):
    csv_text = "Transaction ID, MERCHANT ,Category ID,Needs Review\na,Shop,c-1,no"
    books = make_books(uploaded_files=[make_upload(csv_text.replace("\na", "\nb"))])
    load_files(
        books,
        table=EDITS,
        paths=[saved(tmp_path / "1" / "older.csv", csv_text)],
        raw_ids=True,
    )
    metrics = intake.import_older_edit_files(books).figures
    assert metrics == {"records": 1, "to_push": 1, "taken_in": 1, "refused_files": 0}
    plan_df = edits.apply_raw_id_edits(books).rows
    assert values(plan_df, "edit_no", "txn_id", "merchant", "category_id") == [
        (1, "a", "Shop", "c-1"),
        (2, "b", "Shop", "c-1"),
    ]
    with pytest.raises(MissingColumnsError, match="txn_id, needs_review"):
        load_files(
            books,
            table=EDITS,
            paths=[saved(tmp_path / "1" / "thin.csv", "Merchant\nShop")],
            raw_ids=True,
        )


def test_ledger_without_id_column_gets_positional_ids(spark, tmp_path):
    csv_text = "row_no,household_id,Date,Amount,Category\n7,1,2026-01-01,-1,A\n9,1,2026-01-02,-1,A\n8,2,2026-01-01,-1,A"
    books = Books(
        spark,
        str(tmp_path),
        locations={
            LEDGER: str(saved(tmp_path / "ledger" / "all.csv", csv_text).parent)
        },
    )
    assert values(
        reports.build_recurring_analysis(books).ledger, "row_no", "txn_id"
    ) == [(7, "0"), (8, "0"), (9, "1")]


def test_screened_records_are_written_with_ledger_schema(make_books):
    books = make_books(**WORKED_EXAMPLES["screen_files_for_recurring"].tables)
    job = reports.screen_files(books)
    assert values(
        books.stored("screened_files/incomplete").read(), "file_id", "missing_required"
    ) == [(2, "category")]
    screened_books = Books(
        books.spark, books, locations={LEDGER: job.written["screened_files/analyzed"]}
    )
    assert values(screened_books.ledger(), "txn_id", "amount", "raw_name") == [
        ("2", "-1", "STATEMENT")
    ]


def test_rebase_drops_stale_fields_and_holds_conflicting_edits(make_books):
    books = make_books(**WORKED_EXAMPLES["rebase_pending_edits"].tables)
    assert edits.rebase_edits(books).figures == {
        "unchecked": 1,
        "agreed": 2,
        "send": 2,
        "stale": 1,
        "conflict": 1,
    }
    assert values(
        books.stored("rebased_edits").read(), "edit_no", "present", "amount"
    ) == [
        (1, ["category", "txn_date", "notes", "tags"], None),
        (3, ["notes"], None),
    ]
    assert values(books.stored("held_edits").read(), "edit_no", "field") == [
        (2, "category"),
        (2, "merchant"),
    ]


def test_restoring_ids_leaves_other_data_unchanged(make_books):
    books = make_books(**WORKED_EXAMPLES["restore_lost_ids"].tables)
    original_df = books.ledger()
    assert upkeep.restore_lost_ids(books).figures == {
        "restored": 1,
        "ambiguous": 3,
        "unmatched": 2,
    }
    assert values(
        books.ledger().exceptAll(original_df), "row_no", "txn_id", "amount"
    ) == [(1, "one", "($1)")]
    assert books.ledger().count() == original_df.count()
