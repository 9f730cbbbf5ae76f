"""Jobs that validate edits, list pending service calls and apply accepted edits to the stored tables.

These jobs never call the service. A separate sender processes the outbox and records the responses as acknowledgements.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import quoted
from tallyhouse.jobs.outputs import JobResult, Outputs, count_by_value
from tallyhouse.operators import edits, merges, reconciliation, undo
from tallyhouse.operators.keyed import materialize_grouped, upsert_by_key, without_index
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import HOUSEHOLD, METADATA_PREFIX, TRANSACTION_KEYS, TXN_KEY
from tallyhouse.sources.books import ACKS, CATEGORIES, LEDGER, PAGES, QUEUE, TAGS, Books
from tallyhouse.sources.pages import parse_pages
from tallyhouse.sources.stored import without_notes

EDIT_QUARANTINE = "quarantine/edits"

# Metadata columns stored with the patched ledger, so a job can read its result back instead of recomputing the join.
APPLIED_EDIT = f"{METADATA_PREFIX}edit_no"
_MATCHED = f"{METADATA_PREFIX}edit_count"


def load_validated_edits(books: Books) -> DataFrame:
    """Load all non-legacy edits and validate them against the categories and tags."""
    return edits.validate_edits(
        edits.exclude_legacy_edits(books.edits()),
        books.read(CATEGORIES),
        books.read(TAGS),
    )


def accepted_edits(books: Books, validated_df: DataFrame) -> DataFrame:
    """Return the latest valid edit accepted by the service for each transaction."""
    return edits.get_latest_edits(
        edits.get_delivered_edits(edits.valid_edits(validated_df), books.read(ACKS))
    )


def plan_edits(books: Books) -> JobResult:
    """Write the change plan and the rejected edits without modifying the ledger or the queue."""
    with Outputs(books) as out:
        metrics = {
            "planned": "count_if(reject_field is null)",
            "skipped": "count(reject_field)",
        }
        validated_df = out.keep(load_validated_edits(books), **metrics)
        plan_df = edits.change_plan(validated_df)
        out.write("change_plan", edits.valid_edits(plan_df).drop("reject_field"))
        out.write(EDIT_QUARANTINE, edits.get_rejected_edits(validated_df))
    return out.result(plan_df)


def build_outbox(books: Books) -> JobResult:
    """Write the pending service calls as JSON records so that an interrupted delivery can resume."""
    pending_calls_df = edits.plan_pending_calls(
        load_validated_edits(books), books.read(ACKS, optional=True)
    )
    with Outputs(books) as out:
        calls_df = out.keep(
            pending_calls_df, edits="count_if(call_no = 1)", calls="count(*)"
        )
        outbox_df = calls_df.orderBy(HOUSEHOLD, "edit_no", "call_no").withColumn(
            "payload", F.parse_json("payload")
        )
        out.write("outbox.json", outbox_df, "json")
    return out.result(calls_df)


def rebase_edits(books: Books) -> JobResult:
    """Rebase pending edits onto the latest pull so that sending them does not overwrite remote changes."""
    submitted_df = edits.with_delivery_status(
        edits.valid_edits(load_validated_edits(books)), books.read(ACKS, optional=True)
    )
    pending_df = materialize(
        submitted_df.filter("not delivered").select(
            *map(quoted, books.edits().columns), TXN_KEY
        )
    )
    pulled_df = merges.get_latest_pulled_records(parse_pages(books.read(PAGES)))
    rebased_df = reconciliation.rebase(pending_df, books.ledger(["txn_id"]), pulled_df)
    with Outputs(books) as out:
        verdicts_df = out.keep(
            rebased_df, **count_by_value("verdict", reconciliation.VERDICTS)
        )
        out.write(
            "rebased_edits",
            reconciliation.get_sendable_edits(pending_df, verdicts_df).drop(TXN_KEY),
        )
        out.write("held_edits", verdicts_df.filter("held").drop("held"))
    return out.result(verdicts_df)


def undo_last_batch(books: Books) -> JobResult:
    """Write edit files that revert each household's latest delivered batch, and list changes that need manual repair.

    Previous values come from earlier batches, falling back to the ledger, which must not have had any edits applied.
    The stored ledger and edits are not modified.
    """
    accepted_df = edits.get_delivered_edits(
        edits.valid_edits(load_validated_edits(books)), books.read(ACKS)
    )
    undo_cells_df = undo.build_undo_plan(
        materialize(accepted_df),
        books.ledger(["txn_id"]),
        books.read(CATEGORIES),
        books.read(TAGS),
    )
    with Outputs(books) as out:
        plan_df = out.keep(undo_cells_df, **count_by_value("verdict", undo.VERDICTS))
        out.write("undo/edits.csv", undo.build_undo_edits(plan_df), "csv")
        manual_repair_df = plan_df.filter("verdict in ('stuck', 'unknown')")
        out.write(
            "undo/repair_by_hand.csv",
            manual_repair_df.orderBy(HOUSEHOLD, "txn_id", "field"),
            "csv",
        )
    return out.result(plan_df)


def write_patched_ledger(
    out: Outputs,
    ledger_df: DataFrame,
    latest_edits_df: DataFrame,
    *,
    as_patch: bool = False,
) -> None:
    """Apply the latest edits to the ledger and write the full table, or only the affected rows if ``as_patch``."""
    patched_df = merges.patch_rows(
        ledger_df, latest_edits_df, "inner" if as_patch else "left"
    )
    (out.patch if as_patch else out.write)(
        LEDGER, patched_df.withColumnRenamed("edit_no", APPLIED_EDIT)
    )


def write_reconciled_queue(
    out: Outputs, queue_df: DataFrame, ledger_df: DataFrame, latest_edits_df: DataFrame
) -> DataFrame:
    """Reconcile and overwrite the stored queue, and return the reconciled rows with their ``origin`` column."""
    metrics = {"added_back": "count_if(origin = 'ledger')", "remaining": "count(*)"}
    reconciled_df = out.keep(
        merges.reconcile_queue(queue_df, ledger_df, latest_edits_df), **metrics
    )
    out.write(QUEUE, merges.conform_to_queue(reconciled_df, queue_df))
    out.measure(
        queue_df,
        removed=F.count("*") - out.figures["remaining"] + out.figures["added_back"],
    )
    return reconciled_df


def apply_edits(
    books: Books,
    *,
    dry_run: bool = True,
    update_local: bool = False,
    local_only: bool = False,
    as_patch: bool = False,
) -> JobResult:
    """Validate the edits and optionally patch the ledger and the queue with those that the service accepted.

    dry_run: only write the change plan and the rejected edits
    update_local: write the patched ledger and queue instead of only reporting delivery metrics
    local_only: skip validation and delivery, and replay all edits on the stored tables
    as_patch: write only the changed ledger rows instead of a full new version
    """
    if local_only:
        return replay_edits(books)
    if dry_run:
        return plan_edits(books)
    ledger_df = books.indexed_ledger()
    acks_df = books.read(ACKS, optional=True)
    with Outputs(books) as out:
        validated_df = out.keep(
            edits.with_delivery_status(load_validated_edits(books), acks_df).drop(
                "attempts"
            ),
            pushed="count_if(reject_field is null and delivered)",
            skipped="count(reject_field)",
            failed="count_if(reject_field is null and not delivered)",
        )
        out.write(
            EDIT_QUARANTINE, edits.get_rejected_edits(validated_df).drop("delivered")
        )
        latest_edits_df = materialize_grouped(
            edits.get_latest_edits(edits.valid_edits(validated_df).filter("delivered")),
            TRANSACTION_KEYS,
        )
        if update_local:
            write_patched_ledger(out, ledger_df, latest_edits_df, as_patch=as_patch)
    if not update_local:
        return out.result(without_index(merges.patch_rows(ledger_df, latest_edits_df)))

    # Update the queue only after the ledger is committed, so no row is dequeued before its review is persisted.
    stored_df = without_notes(
        books.spark.read.parquet(out.written[LEDGER]).withColumnRenamed(
            APPLIED_EDIT, "edit_no"
        )
    )
    with out:
        changed_df = stored_df.filter("edit_no is not null").drop("edit_no")
        write_reconciled_queue(
            out, books.queue(["txn_id"], optional=True), changed_df, latest_edits_df
        )
    return out.result(
        upsert_by_key(without_index(ledger_df), stored_df, ["row_no"])
        if as_patch
        else stored_df
    )


def reconcile_queue(books: Books) -> JobResult:
    """Sync the review queue with the accepted edits by patching it, dropping reviewed rows and adding reopened ones."""
    latest_edits_df = materialize_grouped(
        accepted_edits(books, load_validated_edits(books)), TRANSACTION_KEYS
    )
    with Outputs(books) as out:
        queue_df = books.queue(["txn_id"], optional=True)
        reconciled_df = write_reconciled_queue(
            out, queue_df, books.ledger(["txn_id"]), latest_edits_df
        )
    return out.result(reconciled_df)


def replay_edits(
    books: Books, *, update_id: str | None = None, ledger_only: bool = False
) -> JobResult:
    """Complete an interrupted local update by replaying every edit on the ledger and then on the queue.

    Replaying is idempotent, so the job can be rerun after a failure at any point. The result contains the rows of
    both tables, distinguished by the ``target`` column.

    update_id: identifier for this update; a table already committed under this id is not rewritten
    ledger_only: update only the ledger and leave the queue for a later run
    """
    latest_edits_df = materialize_grouped(
        edits.get_latest_edits(edits.exclude_legacy_edits(books.edits())),
        TRANSACTION_KEYS,
    )
    with Outputs(books, update_id) as out:
        if update_id and (existing_version := books.stored(LEDGER).find(update_id)):
            out.written[LEDGER] = existing_version.folder
        else:
            write_patched_ledger(out, books.indexed_ledger(), latest_edits_df)
    ledger_df = books.ledger()
    result_df = ledger_df.withColumnRenamed("row_no", "source_no").withColumn(
        "target", F.lit("ledger")
    )
    if not ledger_only:
        with out:
            queue_df = books.queue(["txn_id"], optional=True, before=update_id)
            reconciled_df = write_reconciled_queue(
                out, queue_df, ledger_df, latest_edits_df
            )
        queued_df = reconciled_df.withColumn(
            "target", F.expr("if(origin = 'queue', 'queue', 'requeued')")
        ).drop("origin")
        result_df = result_df.unionByName(queued_df, allowMissingColumns=True)
    return out.result(result_df, complete={LEDGER, QUEUE} <= set(out.written))


def apply_raw_id_edits(
    books: Books, *, dry_run: bool = True, update_local: bool = False
) -> JobResult:
    """Apply legacy edits, which only mark rows as reviewed and keep the existing value where a field is empty.

    dry_run: only write the planned service updates
    update_local: write the patched ledger and the pruned queue
    """
    submitted_df = books.edits(["txn_id", "needs_review"])
    out = Outputs(books)
    if dry_run:
        plan_df = edits.raw_id_plan(submitted_df)
        with out:
            out.write("raw_id_plan", plan_df, planned="count(*)")
        return out.result(plan_df)
    accepted_df = out.keep(
        edits.get_delivered_edits(
            edits.get_reviewed_edits(submitted_df), books.read(ACKS)
        ),
        pushed="count(*)",
    )
    merged_edits_df = merges.merge_legacy_edits(accepted_df)
    patched_df = merges.apply_legacy_edits(books.ledger(["txn_id"]), merged_edits_df)
    with out:
        if update_local:
            out.write(
                LEDGER,
                patched_df.withColumnRenamed("edit_count", _MATCHED),
                matched=f"count_if({_MATCHED} > 0)",
            )
        else:
            out.measure(patched_df, matched="count_if(edit_count > 0)")
    if not update_local:
        return out.result(patched_df)

    queue_df = books.queue(["txn_id"], optional=True)
    with out:
        unreviewed_df = merges.prune_queue(
            merges.apply_legacy_edits(queue_df, merged_edits_df).drop("edit_count")
        )
        out.write(QUEUE, unreviewed_df, remaining="count(*)")
    with out:
        out.measure(queue_df, removed=F.count("*") - out.figures["remaining"])
    return out.result(
        books.spark.read.parquet(out.written[LEDGER]).withColumnRenamed(
            _MATCHED, "edit_count"
        )
    )
