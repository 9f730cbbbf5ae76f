"""Tests for ingesting uploaded edits: idempotency, timestamps, and separate outboxes for legacy and current edits."""

from datetime import timedelta

from tallyhouse.jobs import edits, intake
from tallyhouse.jobs.edit_rounds import run_edit_round
from tallyhouse.plans.edits import push_older_edit_files
from tallyhouse.plans.streams import stream_edit_delivery
from tallyhouse.sources.books import ACKS, EDITS
from tests.support import FIXED_NOW, ack, edit, read_json, txn, make_upload, values

LEGACY_CSV = "id,merchant_name,category_id,Notes,needs_review\n a , Shop ,c-1,,no\nb,NaN,,,0\nc,Open,,,yes\n,No id,,,n"


def test_only_reviewed_records_generate_calls_and_ingestion_is_idempotent(
    spark, make_books
):
    books = make_books(
        edit_rows=[edit("a", needs_review="n")],
        delivery_acks=[ack(7)],
        uploaded_files=[
            make_upload(LEGACY_CSV),
            make_upload("id\na"),
            make_upload(LEGACY_CSV, "edits", household_id=2),
        ],
    )
    columns = [
        "file_id",
        "record_no",
        "call_no",
        "call_kind",
        "edit_no",
        "household_id",
        "txn_id",
        "merchant",
    ]
    calls_df = push_older_edit_files(spark, books)
    assert values(calls_df, *columns) == [
        (1, 1, 1, "update", 8, 1, "a", "Shop"),
        (1, 1, 2, "review", 8, 1, "a", None),
        (1, 2, 1, "review", 9, 1, "b", None),
        (3, 1, 1, "update", 10, 2, "a", "Shop"),
        (3, 1, 2, "review", 10, 2, "a", None),
        (3, 2, 1, "review", 11, 2, "b", None),
    ]
    assert set(values(calls_df, "string(submitted_at)")) == {"2026-11-01 00:00:00"}


def test_legacy_edits_stay_in_legacy_outbox_until_acknowledged(spark, make_books):
    books = make_books(
        ledger_rows=[txn(" a ", notes="kept")],
        uploaded_files=[make_upload(LEGACY_CSV), make_upload("id\na")],
    )
    base_metrics = {"records": 4, "to_push": 2, "not_to_push": 2, "refused_files": 1}
    first_run_metrics = base_metrics | {"taken_in": 2, "already_taken": 0, "calls": 3}
    assert intake.push_older_edit_files(books).figures == first_run_metrics
    assert (
        not books.stored(EDITS).current()
        and not books.stored(intake.LEGACY_OUTBOX).current()
    )
    assert (
        intake.push_older_edit_files(books, taken_at=FIXED_NOW, dry_run=False).figures
        == first_run_metrics
    )
    assert values(
        books.stored(intake.LEGACY_FILE_QUARANTINE).read(), "missing_required"
    ) == ["needs_review"]
    assert edits.build_outbox(books).figures == {"edits": 0, "calls": 0}

    ack_row = (1, 1, FIXED_NOW + timedelta(seconds=1), True, None)
    books.stored(ACKS).patch(spark.createDataFrame([ack_row], books.read(ACKS).schema))
    second_run = intake.push_older_edit_files(books, dry_run=False)
    assert second_run.figures == base_metrics | {
        "taken_in": 0,
        "already_taken": 2,
        "calls": 1,
    }
    assert [
        call["txn_id"] for call in read_json(second_run.written[intake.LEGACY_OUTBOX])
    ] == ["b"]
    assert values(
        edits.apply_edits(books, dry_run=False).rows, "merchant", "notes"
    ) == [("Shop", "kept")]
    assert values(
        edits.apply_raw_id_edits(books, dry_run=False).rows, "merchant", "notes"
    ) == [(" Shop ", "kept")]


def test_unacknowledged_uploaded_edits_are_reported_as_overdue(spark, make_books):
    files = [
        make_upload("id,Needs Review\na,no\nb,yes", "edits"),
        make_upload('[{"id": "c"}]', "edits", "new.json"),
    ]
    books = make_books(uploaded_files=files)
    intake.import_older_edit_files(books)
    run_edit_round(books)
    assert values(books.edits(), "txn_id", "older_style") == [
        ("a", True),
        ("b", None),
        ("c", None),
    ]
    assert values(stream_edit_delivery(spark, books), "outcome") == ["overdue"] * 3
