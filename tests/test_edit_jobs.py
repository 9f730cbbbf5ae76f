"""Tests for planning, delivering and applying edits."""

import pytest

from tallyhouse import Books, MissingColumnsError
from tallyhouse.jobs import cycle, edits
from tallyhouse.schema import LEDGER_FIELDS
from tallyhouse.sources.books import EDITS, LEDGER, QUEUE
from tests.support import (
    ack,
    categories,
    edit,
    page,
    read_json,
    result,
    tags,
    txn,
    user_column_sql,
    values,
    write_table,
)


@pytest.fixture
def books(make_books):
    queued_txn = txn("queued", notes="old", needs_review="True")
    return make_books(
        ledger_rows=[
            queued_txn,
            txn("reopened", receipt="r-1"),
            txn("noted"),
            txn("refused"),
        ],
        review_queue=[queued_txn, txn("waiting", needs_review="maybe")],
        edit_rows=[
            edit("queued", needs_review="n", notes=None),
            edit("reopened", needs_review="yes"),
            edit("noted", notes="hello"),
            edit("refused", merchant=" ", amount="($5)", notes="", tags="Work, Work"),
            edit("queued", tags="Work,Nope,Never", merchant="Wrong"),
            edit("queued", category="Mystery", amount="ten"),
        ],
        delivery_acks=[
            ack(1),
            ack(2, ok=False),
            ack(2),
            ack(3),
            ack(4, ok=None),
            ack(5),
        ],
        export_pages=[
            page([result("noted", amount=-1), result("new")]),
            page("timed out"),
        ],
        category_records=categories(Food=["Groceries"]),
        tag_records=tags("Work"),
    )


def state(books):
    return values(books.ledger(), "row_no", *LEDGER_FIELDS), values(
        books.queue(), "queue_no", *LEDGER_FIELDS
    )


def test_apply_edits_defaults_to_dry_run(books):
    job = edits.apply_edits(books, update_local=True)
    assert job.figures == {"planned": 4, "skipped": 2}
    assert set(job.written) == {"change_plan", edits.EDIT_QUARANTINE}
    rejects = values(
        books.stored(edits.EDIT_QUARANTINE).read(),
        "edit_no",
        "reject_field",
        "reject_value",
    )
    assert rejects == [(5, "tags", "Nope"), (6, "category", "Mystery")]


def test_ledger_and_queue_are_not_written_without_update_local(books):
    job = edits.apply_edits(books, dry_run=False)
    assert job.figures == {"pushed": 3, "skipped": 2, "failed": 1}
    assert not {LEDGER, QUEUE} & set(job.written)


@pytest.mark.parametrize("as_patch", [False, True])
def test_accepted_edits_update_ledger_and_queue_idempotently(books, as_patch):
    job = edits.apply_edits(books, dry_run=False, update_local=True, as_patch=as_patch)
    assert job.figures == {
        "pushed": 3,
        "skipped": 2,
        "failed": 1,
        "removed": 1,
        "added_back": 1,
        "remaining": 2,
    }
    assert values(
        books.ledger(),
        "row_no",
        "merchant",
        "notes",
        "needs_review",
        user_column_sql("receipt"),
    ) == [
        (1, "Shop", None, "n", None),
        (2, "Shop", None, "yes", "r-1"),
        (3, "Shop", "hello", "False", None),
        (4, "Shop", None, "False", None),
    ]
    assert values(books.queue(), "queue_no", "txn_id") == [
        (2, "waiting"),
        (3, "reopened"),
    ]
    first_run_state = state(books)
    edits.apply_edits(books, dry_run=False, update_local=True)
    assert edits.reconcile_queue(books).figures == {
        "removed": 0,
        "added_back": 0,
        "remaining": 2,
    }
    assert state(books) == first_run_state


def test_outbox_payload_distinguishes_cleared_from_unchanged_fields(books):
    update_call, tag_call = read_json(edits.build_outbox(books).written["outbox.json"])
    assert update_call["payload"] == {
        "merchant": None,
        "amount": -5,
        "tag_ids": ["t-Work", "t-Work"],
    }
    assert (update_call["txn_id"], update_call["failed_attempts"]) == ("refused", 1)
    assert (tag_call["call_no"], tag_call["tag_ids"], tag_call["payload"]) == (
        2,
        ["t-Work", "t-Work"],
        None,
    )


@pytest.mark.parametrize("update_id", [None, "named"])
def test_interrupted_local_update_can_be_resumed(spark, books, update_id):
    baseline_books = Books(spark, books.source)
    assert edits.apply_edits(baseline_books, local_only=True).figures["complete"]
    assert not edits.replay_edits(books, update_id=update_id, ledger_only=True).figures[
        "complete"
    ]
    assert edits.replay_edits(books, update_id=update_id).figures["complete"]
    assert state(books) == state(baseline_books)
    assert values(books.ledger().filter("txn_id = 'queued'"), "amount") == ["ten"]


def test_legacy_edits_are_merged_and_never_clear_fields(make_books):
    row = txn("a", notes="old", needs_review="True")
    books = make_books(
        ledger_rows=[row, txn(" a")],
        review_queue=[row, txn("b", needs_review="")],
        edit_rows=[
            edit("a", merchant="New", needs_review="no"),
            edit("a", merchant="", notes=None, hidden="1", needs_review="0"),
        ],
        delivery_acks=[ack(1), ack(2)],
    )
    assert edits.apply_raw_id_edits(books).figures == {"planned": 2}
    job = edits.apply_raw_id_edits(books, dry_run=False, update_local=True)
    assert job.figures == {"pushed": 2, "matched": 1, "removed": 1, "remaining": 1}
    assert values(books.ledger(), "row_no", "merchant", "notes", "hidden") == [
        (1, "New", "old", "1"),
        (2, "Shop", None, "False"),
    ]
    assert values(books.queue(), "txn_id") == ["b"]


def test_legacy_edits_require_id_and_review_columns(spark, tmp_path):
    write_table(
        tmp_path / f"{EDITS}.parquet",
        EDITS,
        [edit("a")],
        without=["txn_id", "needs_review", "tags"],
    )
    with pytest.raises(MissingColumnsError, match="txn_id, needs_review$"):
        edits.apply_raw_id_edits(Books(spark, str(tmp_path)))


@pytest.mark.parametrize("broken", list(cycle.STAGES))
def test_review_cycle_resumes_from_failed_stage(books, monkeypatch, broken):
    def raise_connection_error(_):
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setitem(
            cycle.STAGES, broken, (raise_connection_error, cycle.STAGES[broken][1])
        )
        cycle.run_review_cycle(books, cycle_id="october")
    job = cycle.run_review_cycle(books, cycle_id="october")
    stages = list(cycle.STAGES)
    assert job.figures["stages_run"] == stages[stages.index(broken) :]
    assert values(
        job.rows, "group_name", "txn_count", "net_amount", "open_reviews"
    ) == [("Food", 5, -41, 3)]
    assert books.stored("quarantine/pages").read().count() == 1
    assert books.stored(edits.EDIT_QUARANTINE).read().count() == 2
    assert cycle.run_review_cycle(books, cycle_id="october").figures["stages_run"] == []
