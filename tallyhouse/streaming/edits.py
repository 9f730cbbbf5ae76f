"""Streaming query that applies submitted edits to the stored ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.literals import null
from tallyhouse.jobs.edits import EDIT_QUARANTINE
from tallyhouse.jobs.outputs import Outputs
from tallyhouse.operators.edits import (
    has_field,
    get_rejected_edits,
    valid_edits,
    validate_edits,
)
from tallyhouse.operators.keyed import filter_rows_with_id, last_per_key, look_up
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import EDITABLE_FIELDS, TRANSACTION_KEYS, TXN_KEY
from tallyhouse.sources.books import CATEGORIES, EDITS, LEDGER, TAGS, Books
from tallyhouse.streaming.runner import (
    StreamOptions,
    read_landing_stream,
    start_batches,
)

SEEN_EDITS = "seen_edits"

_SEEN_EDIT_COLUMNS = (
    *TRANSACTION_KEYS,
    "batch_id",
    "edit_no",
    "reject_field",
    "present",
    *EDITABLE_FIELDS,
)


def _format_per_field(template: str) -> str:
    return ", ".join(template.format(cell=field) for field in EDITABLE_FIELDS)


def _apply_edit_history(ledger_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Return the updated ledger rows for the transactions in ``edits_df``, given their full history of valid edits.

    Only a transaction's last edit in each edit batch applies, and each field takes its value from the highest batch
    that sets it. Rows track which edit wrote each field and the original value, so edits may arrive in any order and
    grouping: if a late edit supersedes another in the same batch, the superseded edit's changes are reverted.
    """
    if "edited_by" not in ledger_df.columns:
        tracking_templates = {"edited_by": "{cell}:bigint", "unedited": "{cell}:string"}
        ledger_df = ledger_df.withColumns(
            {
                name: null(f"struct<{_format_per_field(template)}>")
                for name, template in tracking_templates.items()
            }
        )
        ledger_df = ledger_df.withColumn("edits_applied", null("bigint"))
    latest_writes = [
        F.max(
            F.when(
                has_field(field), F.expr(f"struct(batch_id, edit_no, {field} as text)")
            )
        ).alias(field)
        for field in EDITABLE_FIELDS
    ]
    merged_edits_df = (
        last_per_key(edits_df, [*TRANSACTION_KEYS, "batch_id"], "edit_no")
        .groupBy(*TRANSACTION_KEYS)
        .agg(F.struct(F.count("*").alias("edits"), *latest_writes).alias("_new"))
    )
    update_exprs = (
        {
            field: f"""case when _new.{field}.edit_no <=> edited_by.{field} then {field}
                       when _new.{field} is null then unedited.{field} else _new.{field}.text end"""
            for field in EDITABLE_FIELDS
        }
        | {
            "edited_by": f"struct({_format_per_field('_new.{cell}.edit_no as {cell}')})",
            "unedited": f"struct({_format_per_field('if(edited_by.{cell} is null, {cell}, unedited.{cell}) as {cell}')})",
            "edits_applied": "_new.edits",
        }
    )
    matched_df = look_up(
        filter_rows_with_id(ledger_df),
        merged_edits_df,
        TRANSACTION_KEYS,
        "inner",
        sparse=True,
    )
    return matched_df.withColumns(
        {name: F.expr(sql) for name, sql in update_exprs.items()}
    ).drop(TXN_KEY, "_new")


def editing_batch(out: Outputs, edits: DataFrame) -> None:
    """Validate one micro-batch of edits and patch the ledger. Previously processed edits are ignored."""
    books = out.books
    edits = edits.dropDuplicates(["edit_no"])
    if (seen_df := books.stored(SEEN_EDITS).read(before=out.label)) is not None:
        edits = edits.join(seen_df, "edit_no", "left_anti")
    validated_df = materialize(
        validate_edits(edits, books.read(CATEGORIES), books.read(TAGS))
    )
    out.patch(EDIT_QUARANTINE, get_rejected_edits(validated_df))
    out.patch(SEEN_EDITS, validated_df.select(*_SEEN_EDIT_COLUMNS))

    history_df = valid_edits(validated_df.select(*_SEEN_EDIT_COLUMNS))
    if seen_df is not None:
        affected_keys_df = history_df.select(*TRANSACTION_KEYS).distinct()
        history_df = history_df.unionByName(
            look_up(
                valid_edits(seen_df),
                affected_keys_df,
                TRANSACTION_KEYS,
                "left_semi",
                sparse=True,
            )
        )
    out.patch(
        LEDGER,
        _apply_edit_history(books.ledger(["txn_id"], before=out.label), history_df),
    )


def start_editing(
    books: Books, *, landing: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Patch the stored ledger with edit batches as they are submitted, and quarantine invalid edits.

    landing: the directory whose edit_rows subdirectory receives the edits
    """
    edits_df = read_landing_stream(books, landing, EDITS, options)
    return start_batches(
        books, "editing", edits_df, editing_batch, options, changes=[LEDGER]
    )
