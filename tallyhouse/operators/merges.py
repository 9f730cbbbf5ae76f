"""Merge pulled records and edits into the ledger and the review queue.

Changes are first deduplicated to one row per transaction, so joins never fan out. A small change set is
broadcast, which avoids shuffling a large ledger.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import is_false, is_true
from tallyhouse.functions.literals import quoted
from tallyhouse.operators.edits import has_field
from tallyhouse.operators.keyed import (
    KEY_PART,
    first_per_key,
    filter_rows_with_id,
    is_indexed,
    last_per_key,
    look_up,
    materialize_grouped,
    with_txn_key,
    without_txn_key,
)
from tallyhouse.operators.ordered import append_numbered
from tallyhouse.runtime.sizing import share
from tallyhouse.schema import (
    LEDGER_FIELDS,
    DETAIL_FIELDS,
    EDITABLE_FIELDS,
    HOUSEHOLD,
    TRANSACTION_KEYS,
    TXN_KEY,
)
from tallyhouse.sources.pages import ARRIVAL_ORDER, pages_to_ledger_rows, readable_pages

# Fields that a legacy edit can update locally.
RAW_ID_CELLS = ("merchant", "notes", "hidden", "needs_review")

_RAW_ID_KEY = (HOUSEHOLD, "txn_id")


def get_latest_pulled_records(parsed_pages: DataFrame) -> DataFrame:
    """Return the latest record for each transaction by arrival order, regardless of transaction date."""
    rows = filter_rows_with_id(pages_to_ledger_rows(parsed_pages)).select(
        *TRANSACTION_KEYS, *ARRIVAL_ORDER, *LEDGER_FIELDS
    )
    return last_per_key(rows, TRANSACTION_KEYS, *ARRIVAL_ORDER)


def compute_upsert_changes(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the full ledger rows to upsert for the ``incoming`` transactions, with an ``action`` column.

    A matched transaction replaces the last ledger row with its id, preserving that row's number and user columns
    (``updated``). An unmatched one has no row number yet (``appended``). If the ledger tracks arrival order,
    records that arrived before the stored version are ignored.
    """
    incoming = share(incoming)
    tracks_arrival = set(ARRIVAL_ORDER) <= set(ledger.columns)
    existing = filter_rows_with_id(ledger).drop(*LEDGER_FIELDS)
    if tracks_arrival:
        existing = existing.withColumn("_held", F.struct(*ARRIVAL_ORDER)).drop(
            *ARRIVAL_ORDER
        )
    matched = look_up(
        existing,
        incoming.select(*TRANSACTION_KEYS),
        TRANSACTION_KEYS,
        "left_semi",
        sparse=True,
    ).drop(KEY_PART)
    changes = incoming.join(
        last_per_key(matched, TRANSACTION_KEYS, "row_no"),
        list(TRANSACTION_KEYS),
        "left",
    )
    if tracks_arrival:
        changes = changes.filter(
            F.isnull("_held") | (F.col("_held") <= F.struct(*ARRIVAL_ORDER))
        ).drop("_held")
    else:
        changes = changes.drop(*ARRIVAL_ORDER)
    return changes.drop(TXN_KEY).withColumn(
        "action", F.expr("if(row_no is null, 'appended', 'updated')")
    )


def number_appended_rows(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Assign row numbers above the ledger's current maximum to the appended rows in ``changes``."""
    appended = append_numbered(
        ledger, changes.filter("row_no is null"), "row_no", [HOUSEHOLD, "txn_id"]
    )
    return changes.filter("row_no is not null").unionByName(appended)


def get_latest_runs(parsed_pages: DataFrame) -> DataFrame:
    """Return each household's latest pull run that has a readable page, even if that page is empty."""
    return (
        readable_pages(parsed_pages)
        .groupBy(HOUSEHOLD)
        .agg(F.max("run_id").alias("run_id"))
    )


def get_rows_for_runs(parsed_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the records from the given pull runs, including their arrival order columns."""
    pages = look_up(parsed_pages, runs, [HOUSEHOLD, "run_id"], "left_semi")
    return pages_to_ledger_rows(pages).select(
        HOUSEHOLD, "run_id", *ARRIVAL_ORDER, *LEDGER_FIELDS
    )


def replace_households(
    table: DataFrame, order: str, new_rows: DataFrame, households: DataFrame
) -> DataFrame:
    """Replace all rows for ``households`` with the pulled ``new_rows``, numbered in arrival order."""
    retained = look_up(table, households.select(HOUSEHOLD), [HOUSEHOLD], "left_anti")
    appended = append_numbered(table, new_rows, order, ARRIVAL_ORDER).select(
        order, HOUSEHOLD, *LEDGER_FIELDS
    )
    return retained.unionByName(appended, allowMissingColumns=True)


def with_edit(
    rows: DataFrame, resolved_edits: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each row to its transaction's resolved edit, added as the struct column ``edit``."""
    edit_structs = resolved_edits.select(
        *TRANSACTION_KEYS,
        F.struct("edit_no", "present", *EDITABLE_FIELDS).alias("edit"),
    )
    return look_up(with_txn_key(rows), edit_structs, TRANSACTION_KEYS, how, sparse=True)


def get_edited_value(field: str) -> Column:
    """Return the ``edit`` value verbatim, even if blank, when it includes ``field``; otherwise the current value."""
    return F.expr(f"if(array_contains(edit.present, '{field}'), edit.{field}, {field})")


def patch_rows(
    rows: DataFrame, resolved_edits: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply each transaction's resolved edit to all of its rows and record the ``edit_no``. Never inserts rows."""
    updates = {field: get_edited_value(field) for field in EDITABLE_FIELDS} | {
        "edit_no": F.expr("edit.edit_no")
    }
    return without_txn_key(
        with_edit(rows, resolved_edits, how).withColumns(updates).drop("edit")
    )


def merge_legacy_edits(edits: DataFrame) -> DataFrame:
    """Materialize legacy edits as one row per untrimmed id, keeping the last non-empty value of each field."""
    last_values = [
        F.max_by(
            field, F.when(has_field(field) & (F.col(field) != ""), F.col("edit_no"))
        ).alias(f"_{field}")
        for field in RAW_ID_CELLS
    ]
    return materialize_grouped(
        edits.groupBy(*_RAW_ID_KEY).agg(F.count("*").alias("edit_count"), *last_values),
        _RAW_ID_KEY,
    )


def apply_legacy_edits(rows: DataFrame, merged_edits: DataFrame) -> DataFrame:
    """Apply the output of :func:`merge_legacy_edits` and add each row's ``edit_count``."""
    updates = {field: F.coalesce(f"_{field}", field) for field in RAW_ID_CELLS}
    patched = look_up(rows, merged_edits, _RAW_ID_KEY, sparse=True).withColumns(updates)
    return patched.fillna({"edit_count": 0}).drop(
        *[f"_{field}" for field in RAW_ID_CELLS]
    )


def prune_queue(queue: DataFrame) -> DataFrame:
    """Drop rows explicitly marked as reviewed. Rows with a blank or unparseable flag are kept."""
    return queue.filter(~is_false("needs_review"))


def reconcile_queue(
    queue: DataFrame, ledger: DataFrame, resolved_edits: DataFrame
) -> DataFrame:
    """Apply edits to the queue, drop reviewed rows, and requeue reopened transactions from the ledger.

    ``origin`` is the row's source table (``queue`` or ``ledger``), and ``source_no`` is its row number in that table.
    """
    retained = prune_queue(patch_rows(queue, resolved_edits)).withColumnRenamed(
        "queue_no", "source_no"
    )
    # Reopening a transaction retains all of its queued rows, so only ids missing from the queue need to be requeued.
    reopened = resolved_edits.filter(
        has_field("needs_review") & is_true("needs_review")
    )
    queued = look_up(
        filter_rows_with_id(queue).select(*TRANSACTION_KEYS),
        reopened,
        TRANSACTION_KEYS,
        "left_semi",
        sparse=True,
    )
    missing = look_up(reopened, queued.distinct(), TRANSACTION_KEYS, "left_anti")
    ledger_rows = with_txn_key(patch_rows(ledger, missing, "inner"))
    requeued = first_per_key(ledger_rows, TRANSACTION_KEYS, "row_no").withColumnRenamed(
        "row_no", "source_no"
    )
    requeued = requeued.select(
        *[quoted(name) for name in retained.columns if name in requeued.columns]
    )
    return (
        retained.withColumn("origin", F.lit("queue"))
        .unionByName(
            requeued.withColumn("origin", F.lit("ledger")), allowMissingColumns=True
        )
        .drop("edit_no")
    )


def conform_to_queue(reconciled: DataFrame, queue: DataFrame) -> DataFrame:
    """Conform a reconciled queue to the stored queue's schema, numbering requeued rows after the existing ones."""
    retained = reconciled.filter("origin = 'queue'").withColumn(
        "queue_no", F.col("source_no")
    )
    appended = append_numbered(
        queue, reconciled.filter("origin = 'ledger'"), "queue_no", ["source_no"]
    )
    return retained.unionByName(appended).select(*map(quoted, queue.columns))


def find_duplicate_transactions(ledger: DataFrame) -> DataFrame:
    """Return each duplicated id with its number of ``copies``, its last row number, and whether the rows conflict.

    Keys are counted first, so detail columns are shuffled only for the few duplicated ids.
    """
    keyed = filter_rows_with_id(ledger)
    details = F.struct(*DETAIL_FIELDS)
    # An indexed ledger is counted without a shuffle. Only ids split across key parts appear in more than one group.
    part_columns, is_split = (
        ([KEY_PART], f"{KEY_PART} > 0") if is_indexed(ledger) else ([], "false")
    )
    key_counts = keyed.groupBy(*TRANSACTION_KEYS, *part_columns).count()
    duplicate_keys = (
        key_counts.filter(f"count > 1 or {is_split}")
        .select(*TRANSACTION_KEYS)
        .distinct()
    )
    return (
        look_up(keyed, duplicate_keys, TRANSACTION_KEYS, "left_semi")
        .groupBy(*TRANSACTION_KEYS)
        .agg(
            F.count("*").alias("copies"),
            F.max("row_no").alias("kept_row_no"),
            (F.min(details) != F.max(details)).alias("conflicting"),
        )
    )


def mark_duplicates(ledger: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``copies``, ``conflicting`` and ``kept_row_no``, the number of the row that deduplication would keep."""
    joined = without_txn_key(
        look_up(with_txn_key(ledger), duplicates, TRANSACTION_KEYS)
    )
    filled = joined.fillna({"copies": 1, "conflicting": False})
    return filled.withColumn("kept_row_no", F.coalesce("kept_row_no", "row_no"))
