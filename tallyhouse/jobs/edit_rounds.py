"""The end-to-end edit workflow, which can be rerun on the same tables whenever new edit files arrive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.jobs.edits import apply_edits, build_outbox, load_validated_edits
from tallyhouse.jobs.intake import get_new_edits
from tallyhouse.jobs.outputs import JobResult, Outputs
from tallyhouse.jobs.upkeep import import_edit_files
from tallyhouse.operators.edits import with_delivery_status
from tallyhouse.operators.keyed import look_up
from tallyhouse.operators.ordered import max_or_zero
from tallyhouse.operators.reconciliation import get_last_ledger_rows
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import HOUSEHOLD, TRANSACTION_KEYS, TXN_KEY
from tallyhouse.sources.books import ACKS, EDITS, Books

STATES = ("rejected", "delivered", "owed")

# Columns recording an edit's origin, with SQL defaults for edits that predate the first ingested upload.
_ORIGIN_DEFAULTS = {"round_no": "1", "file_id": "bigint(null)", "record_no": "0L"}
_DISPLAY_CELLS = ("merchant", "category", "needs_review")


def _with_origin_columns(edits_df: DataFrame) -> DataFrame:
    exprs = {
        name: f"coalesce({name}, {default})" if name in edits_df.columns else default
        for name, default in _ORIGIN_DEFAULTS.items()
    }
    return edits_df.withColumns({name: F.expr(sql) for name, sql in exprs.items()})


def _ingest_uploads(books: Books, taken_at: datetime | None) -> JobResult:
    """Append the edits from newly uploaded files to the edits table, assigning unused edit and round numbers."""
    import_result = import_edit_files(books)
    existing_df = _with_origin_columns(books.read(EDITS, optional=True))
    new_edits_df = get_new_edits(books, import_result.rows, taken_at)
    with Outputs(books) as out:
        out.patch(
            EDITS,
            new_edits_df.withColumn(
                "round_no", max_or_zero(existing_df, "round_no") + 1
            ),
        )
    return import_result


def run_edit_round(
    books: Books, *, take_uploads: bool = True, taken_at: datetime | None = None
) -> JobResult:
    """Ingest new edit files, apply the edits that the service accepted, and list the pending service calls.

    A new edit never inherits an earlier edit's acknowledgement, so it is applied to the ledger only after it has been
    sent. The result contains each edit's state alongside the stored values of its transaction.

    take_uploads: ingest edits from uploaded files that have not been ingested yet
    taken_at: submission timestamp for the ingested edits; defaults to the current time
    """
    step_results = [_ingest_uploads(books, taken_at)] if take_uploads else []
    step_results += [
        apply_edits(books, dry_run=False, update_local=True),
        outbox_result := build_outbox(books),
    ]
    edits_df = _with_origin_columns(
        with_delivery_status(
            load_validated_edits(books), books.read(ACKS, optional=True)
        )
    )
    states_df = materialize(
        edits_df.join(
            outbox_result.rows.groupBy("edit_no").agg(F.max("call_no").alias("calls")),
            "edit_no",
            "left",
        ).selectExpr(
            "round_no",
            "coalesce(file_id, edit_no) as source_no",
            "record_no",
            "edit_no",
            HOUSEHOLD,
            TXN_KEY,
            "if(reject_field is null, if(delivered, 'delivered', 'owed'), 'rejected') as state",
            "coalesce(calls, 0) as calls_owed",
        )
    )
    with Outputs(books) as out:
        out.measure(
            states_df, **{state: f"count_if(state = '{state}')" for state in STATES}
        )
    for step_result in step_results:
        out.written.update(step_result.written)
    stored_df = get_last_ledger_rows(books.ledger(), states_df, *_DISPLAY_CELLS)
    stored_df = stored_df.selectExpr(
        *TRANSACTION_KEYS,
        *[f"{col_name} as stored_{col_name}" for col_name in _DISPLAY_CELLS],
    )
    return out.result(
        look_up(states_df, stored_df, TRANSACTION_KEYS).withColumnRenamed(
            TXN_KEY, "txn_id"
        )
    )
