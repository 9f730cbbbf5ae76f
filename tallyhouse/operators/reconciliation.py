"""Reconcile the ledger and pending edits against the remote service's current state."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cells import differs
from tallyhouse.functions.text import empty_as_null, label
from tallyhouse.operators.cleaning import with_types
from tallyhouse.operators.edits import modifies_field
from tallyhouse.operators.keyed import (
    filter_rows_with_id,
    last_per_key,
    look_up,
    with_txn_key,
)
from tallyhouse.runtime.sizing import share
from tallyhouse.schema import EDITABLE_FIELDS, HOUSEHOLD, TRANSACTION_KEYS, TXN_KEY

VERDICTS = ("unchecked", "agreed", "send", "stale", "conflict")
ID_STATUSES = ("restored", "ambiguous", "unmatched")

# Matches long numeric ids that a spreadsheet has converted to scientific notation.
_SCIENTIFIC_NOTATION_PATTERN = r"^[0-9]++(?:\.[0-9]++)?+[Ee]\+[0-9]++\z"
_MATCH_KEY = [HOUSEHOLD, "txn_date", "amount", "account", "raw_name"]


def get_last_ledger_rows(
    ledger: DataFrame, transactions: DataFrame, *fields: str
) -> DataFrame:
    """Return ``row_no`` and ``fields`` from the last ledger row of each of the given transactions."""
    rows = filter_rows_with_id(ledger).select(*TRANSACTION_KEYS, "row_no", *fields)
    lookup_keys = transactions.select(*TRANSACTION_KEYS).distinct()
    return last_per_key(
        look_up(rows, lookup_keys, TRANSACTION_KEYS, "left_semi", sparse=True),
        TRANSACTION_KEYS,
        "row_no",
    )


def _compare_cell(cell: str) -> Column:
    """Return a struct of a field's edit, base and remote values and its verdict, or null if the edit does not set it."""
    source_columns = {
        "edit_value": cell,
        "base_value": f"base.{cell}",
        "remote_value": f"remote.{cell}",
    }
    edit, base, remote = source_columns.values()
    verdict = (
        F.when(F.isnull("row_no") | F.isnull("page_id"), "unchecked")
        .when(~differs(cell, edit, remote), "agreed")
        .when(~differs(cell, remote, base), "send")
        .when(~differs(cell, edit, base), "stale")
        .otherwise("conflict")
    )
    values = [
        empty_as_null(column).alias(name) for name, column in source_columns.items()
    ]
    return F.when(
        modifies_field(cell),
        F.struct(F.lit(cell).alias("field"), *values, verdict.alias("verdict")),
    )


def rebase(pending_edits: DataFrame, ledger: DataFrame, pulled: DataFrame) -> DataFrame:
    """Run a three-way comparison of each field set by a pending edit against its ledger (base) and remote values.

    A field is ``stale`` if the edit matches the ledger but the remote value has changed, and in ``conflict`` if both
    sides changed it to different values. A single conflict marks the whole edit as ``held``.
    """
    pending_edits = share(pending_edits)
    editable_struct = F.struct(*EDITABLE_FIELDS)
    base = get_last_ledger_rows(ledger, pending_edits, *EDITABLE_FIELDS).select(
        *TRANSACTION_KEYS, "row_no", editable_struct.alias("base")
    )
    remote = pulled.select(
        *TRANSACTION_KEYS, "page_id", editable_struct.alias("remote")
    )
    edits = pending_edits.select(
        "edit_no", *TRANSACTION_KEYS, "present", *EDITABLE_FIELDS
    )
    id_columns = [HOUSEHOLD, F.col(TXN_KEY).alias("txn_id"), "row_no", "page_id"]
    comparisons = (
        look_up(look_up(edits, base, TRANSACTION_KEYS), remote, TRANSACTION_KEYS)
        .select(
            "edit_no",
            *id_columns,
            F.inline(F.array(*map(_compare_cell, EDITABLE_FIELDS))),
        )
        .filter("field is not null")
        .withColumn(
            "held",
            F.bool_or(F.col("verdict") == "conflict").over(
                Window.partitionBy("edit_no")
            ),
        )
    )
    return comparisons.select(
        "edit_no",
        "field",
        *[name for name in comparisons.columns if name not in ("edit_no", "field")],
    )


def get_sendable_edits(pending_edits: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Return the pending edits that have no conflicts, with their stale fields removed."""
    edit_status = comparisons.groupBy("edit_no").agg(
        F.bool_or("held").alias("_held"),
        F.expr("collect_list(if(verdict = 'stale', field, null)) as _stale"),
    )
    sendable = pending_edits.join(edit_status, "edit_no", "left").filter(
        "_held is not true"
    )
    updates = {
        field: F.expr(f"if(array_contains(_stale, '{field}'), null, {field})")
        for field in EDITABLE_FIELDS
    }
    present = F.coalesce(F.array_except("present", "_stale"), "present")
    return sendable.withColumns(updates | {"present": present}).drop("_held", "_stale")


def _with_match_key(rows: DataFrame) -> DataFrame:
    typed_rows = with_types(rows, ("txn_date", "amount"))
    return typed_rows.withColumns(
        {field: F.lower(label(field)) for field in ("account", "raw_name")}
    )


def lost_ids(ledger: DataFrame, pulled: DataFrame) -> DataFrame:
    """Return each ledger row with a blank or corrupted id, along with the id recovered from the pulled data, if any.

    An id is restored only if exactly one such row and one pulled transaction missing from the ledger share a match
    key. Both sides are aggregated by match key first, which avoids a many-to-many join.
    """
    has_invalid_id = F.isnull(TXN_KEY) | F.rlike(
        TXN_KEY, F.lit(_SCIENTIFIC_NOTATION_PATTERN)
    )
    invalid_rows = share(
        _with_match_key(with_txn_key(ledger).filter(has_invalid_id)).select(
            "row_no", "txn_id", *_MATCH_KEY
        )
    )
    remote_only = pulled.join(
        filter_rows_with_id(ledger).select(*TRANSACTION_KEYS).distinct(),
        list(TRANSACTION_KEYS),
        "left_anti",
    )
    candidates = (
        _with_match_key(remote_only)
        .groupBy(*_MATCH_KEY)
        .agg(F.count("*").alias("offers"), F.min(TXN_KEY).alias("offer"))
    )
    invalid_counts = invalid_rows.groupBy(*_MATCH_KEY).agg(F.count("*").alias("claims"))
    return look_up(
        invalid_rows, candidates.join(invalid_counts, _MATCH_KEY), _MATCH_KEY
    ).selectExpr(
        "row_no",
        HOUSEHOLD,
        "txn_id as old_id",
        "coalesce(offers, 0) as match_count",
        "if(offers is null, 'unmatched', if(offers = 1 and claims = 1, 'restored', 'ambiguous')) as status",
        "if(status = 'restored', offer, null) as restored_id",
    )


def with_restored_ids(ledger: DataFrame, id_matches: DataFrame) -> DataFrame:
    """Update ``txn_id`` with the ids recovered by :func:`lost_ids`, leaving everything else unchanged."""
    restored_ids = id_matches.filter("restored_id is not null").selectExpr(
        "row_no", "restored_id as _restored"
    )
    joined = look_up(ledger, restored_ids, ["row_no"])
    return joined.withColumn("txn_id", F.coalesce("_restored", "txn_id")).drop(
        "_restored"
    )
