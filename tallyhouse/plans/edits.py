"""Queries that validate, apply and audit edits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import edits, intake
from tallyhouse.jobs.cycle import run_review_cycle
from tallyhouse.jobs.edit_rounds import run_edit_round
from tallyhouse.operators import edit_audits
from tallyhouse.operators.edits import (
    RAW_ID_FIELDS,
    raw_id_plan,
    get_rejected_edits,
    valid_edits,
    get_latest_edits,
)
from tallyhouse.plans.period import INTAKE_TIME
from tallyhouse.schema import LEDGER_FIELDS, HOUSEHOLD
from tallyhouse.sources.books import ACKS, CATEGORIES, Books, Source


def edit_dry_run(spark: SparkSession, source: Source) -> DataFrame:
    """Return each edit with its typed changes, or with the field that failed validation."""
    return edits.apply_edits(Books(spark, source)).rows.withColumn(
        "tag_ids", F.array_join("tag_ids", ",")
    )


def edit_rejections(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rejected edits, each with the field and value that failed validation."""
    rejected_df = get_rejected_edits(edits.load_validated_edits(Books(spark, source)))
    return rejected_df.select(
        "edit_no", HOUSEHOLD, "batch_id", "txn_id", "reject_field", "reject_value"
    )


def edit_outbox(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pending service calls for valid, undelivered edits."""
    calls_df = edits.build_outbox(Books(spark, source)).rows
    return calls_df.withColumn("tag_ids", F.array_join("tag_ids", ",")).drop("payload")


def apply_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the valid, delivered edits and return the ledger with the edit number applied to each row."""
    result = edits.apply_edits(Books(spark, source), dry_run=False, update_local=True)
    return result.rows.select("row_no", HOUSEHOLD, "edit_no", *LEDGER_FIELDS)


def next_edit_round(spark: SparkSession, source: Source) -> DataFrame:
    """Run an edit round on the stored edits, then another with the uploaded files, and return each edit's state."""
    books = Books(spark, source)
    run_edit_round(books, take_uploads=False)
    return run_edit_round(books).rows


def rebase_pending_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each field set by an undelivered edit with the ledger and the latest pull, as in a three-way merge."""
    return edits.rebase_edits(Books(spark, source)).rows


def undo_last_batch(spark: SparkSession, source: Source) -> DataFrame:
    """Return each field set by a household's latest delivered batch, its old value and whether it can be reverted."""
    return edits.undo_last_batch(Books(spark, source)).rows


def reconcile_review_queue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the review queue after applying the valid, delivered edits."""
    return edits.reconcile_queue(Books(spark, source)).rows.select(
        "origin", "source_no", HOUSEHOLD, *LEDGER_FIELDS
    )


def recover_local_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger and queue after retrying a local update that stopped once the ledger was written."""
    books = Books(spark, source)
    edits.replay_edits(books, update_id="recovery", ledger_only=True)
    return edits.replay_edits(books, update_id="recovery").rows.select(
        "target", "source_no", HOUSEHOLD, *LEDGER_FIELDS
    )


def apply_raw_id_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the delivered legacy edits and return the ledger with the number of matching edits per row."""
    result = edits.apply_raw_id_edits(
        Books(spark, source), dry_run=False, update_local=True
    )
    return result.rows.select("row_no", HOUSEHOLD, "edit_count", *LEDGER_FIELDS)


def raw_id_review_queue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the review queue after applying the delivered legacy edits."""
    books = Books(spark, source)
    edits.apply_raw_id_edits(books, dry_run=False, update_local=True)
    return books.queue().select("queue_no", HOUSEHOLD, *LEDGER_FIELDS)


def raw_id_edit_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return the service updates requested by legacy edits."""
    return raw_id_plan(Books(spark, source).edits())


def push_older_edit_files(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest the legacy edit files on two consecutive days and return the pending calls for their reviewed records."""
    books = Books(spark, source)
    intake.push_older_edit_files(books, taken_at=INTAKE_TIME, dry_run=False)
    calls_df = intake.push_older_edit_files(
        books, taken_at=INTAKE_TIME + timedelta(days=1), dry_run=False
    ).rows
    call_columns = ["file_id", "record_no", "call_kind", "call_no", "edit_no"]
    return calls_df.select(
        *call_columns, HOUSEHOLD, "txn_id", "submitted_at", *RAW_ID_FIELDS
    )


def edit_outcome_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the edits in each batch by outcome."""
    books = Books(spark, source)
    return edit_audits.count_edit_outcomes(
        edits.load_validated_edits(books), books.read(ACKS), books.ledger()
    )


def edit_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger fields whose normalized value is changed by the delivered edits."""
    books = Books(spark, source)
    return edit_audits.build_change_log(
        books.ledger(), edits.accepted_edits(books, edits.load_validated_edits(books))
    )


def edit_impact_on_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the change in yearly group totals that applying the valid edits would cause."""
    books = Books(spark, source)
    latest_edits_df = get_latest_edits(valid_edits(edits.load_validated_edits(books)))
    return edit_audits.compute_impact_on_totals(
        books.ledger(), latest_edits_df, books.read(CATEGORIES)
    )


def edit_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fields for which valid edits conflict, or whose edit would be discarded."""
    return edit_audits.find_edit_conflicts(
        edits.load_validated_edits(Books(spark, source))
    )


def review_cycle(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly group totals and open review counts after refreshing and applying the delivered edits."""
    return run_review_cycle(Books(spark, source)).rows
