"""Idempotent ingestion of uploaded file records as edits: rereading a file creates no duplicates."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.jobs.loading import assign_edit_numbers
from tallyhouse.jobs.outputs import JobResult, Outputs
from tallyhouse.operators import edits
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import HOUSEHOLD, LEGACY_FORMAT
from tallyhouse.sources import uploads
from tallyhouse.sources.books import ACKS, EDITS, UPLOADS, Books
from tallyhouse.sources.files import FILE_ORDER

LEGACY_FILE_QUARANTINE = "quarantine/older_edit_files"
LEGACY_OUTBOX = "older_outbox.json"


def get_new_edits(
    books: Books, records: DataFrame, taken_at: datetime | None = None
) -> DataFrame:
    """Return the uploaded records not yet ingested, as edits submitted at ``taken_at`` (default: now).

    Each edit retains its file ID and record number, so one write both stores it and marks its record as ingested.
    """
    existing_edits = books.read(EDITS, optional=True)
    if set(FILE_ORDER) <= set(existing_edits.columns):
        records = records.join(
            existing_edits.select(*FILE_ORDER).dropna(), list(FILE_ORDER), "left_anti"
        )
    return assign_edit_numbers(
        books, records.withColumn("submitted_at", F.lit(taken_at or datetime.now(UTC)))
    )


def _ingest_legacy_files(
    out: Outputs, taken_at: datetime | None, *, store: bool
) -> tuple[DataFrame, DataFrame]:
    """Ingest the uploaded CSV files and return (all records plus one row per rejected file, new edits)."""
    parsed_files = materialize(uploads.parse_legacy_edit_files(out.books.read(UPLOADS)))
    records = out.keep(
        uploads.extract_legacy_edit_records(parsed_files),
        records="count(*)",
        to_push="count_if(to_push)",
    )
    reviewed = records.filter("to_push").withColumnRenamed("to_push", LEGACY_FORMAT)
    new_edits = out.keep(
        get_new_edits(out.books, reviewed, taken_at), taken_in="count(*)"
    )
    rejected = parsed_files.filter("problem is not null")
    missing_col = F.expr(
        "if(places.txn_id is null, 'txn_id', 'needs_review') as missing_required"
    )
    with out:
        if store:
            out.patch(EDITS, new_edits)
        out.write(
            LEGACY_FILE_QUARANTINE,
            rejected.select(*uploads.FILE_COLUMNS, missing_col),
            refused_files="count(*)",
        )
    error_rows = rejected.selectExpr("file_id", "0L as record_no", HOUSEHOLD, "problem")
    return error_rows.unionByName(records, allowMissingColumns=True), new_edits


def import_older_edit_files(
    books: Books, *, taken_at: datetime | None = None
) -> JobResult:
    """Import the reviewed records of all uploaded CSV files as legacy edits, accepting either header style.

    The result lists all records. A file missing the ID or review column is quarantined and appears as a single row.

    taken_at: submission timestamp for the new edits; defaults to now
    """
    out = Outputs(books)
    records, _ = _ingest_legacy_files(out, taken_at, store=True)
    return out.result(records)


def push_older_edit_files(
    books: Books, *, taken_at: datetime | None = None, dry_run: bool = True
) -> JobResult:
    """Ingest the reviewed records of legacy edit files and write the pending service calls for all legacy edits.

    taken_at: submission timestamp for the new edits; defaults to now
    dry_run: do not store edits, and write the calls to a preview instead of the outbox
    """
    out = Outputs(books)
    existing_edits = books.edits(optional=True)
    _, new_edits = _ingest_legacy_files(out, taken_at, store=not dry_run)
    legacy_edits = existing_edits.unionByName(
        new_edits, allowMissingColumns=True
    ).filter(LEGACY_FORMAT)
    pending = edits.plan_pending_raw_id_calls(
        legacy_edits, books.read(ACKS, optional=True), *FILE_ORDER, "submitted_at"
    )
    calls = out.keep(pending, calls="count(*)")
    with out:
        name = f"preview/{LEGACY_OUTBOX}" if dry_run else LEGACY_OUTBOX
        out.write(name, calls.orderBy(HOUSEHOLD, "edit_no", "call_no"), "json")
    record_count, push_count, ingested_count = (
        out.figures[name] for name in ("records", "to_push", "taken_in")
    )
    return out.result(
        calls,
        not_to_push=record_count - push_count,
        already_taken=push_count - ingested_count,
    )
