"""Roll back each household's latest batch of edits, field by field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import differs
from tallyhouse.functions.literals import collection_literal
from tallyhouse.functions.text import empty_as_null, is_not_blank
from tallyhouse.functions.user_columns import USER_COLUMNS, make_user_column
from tallyhouse.operators.edits import (
    NON_CLEARABLE_FIELDS,
    modifies_field,
    validate_edits,
)
from tallyhouse.operators.keyed import look_up
from tallyhouse.operators.reconciliation import get_last_ledger_rows
from tallyhouse.runtime.sizing import share
from tallyhouse.schema import (
    EDITABLE_FIELDS,
    HEADERS,
    HOUSEHOLD,
    TRANSACTION_KEYS,
    TXN_KEY,
)

VERDICTS = ("unknown", "unchanged", "stuck", "undo")


def _if_field(field: str, value: Column) -> Column:
    return F.when(F.col("field") == field, value)


def _get_latest_writes(accepted: DataFrame) -> DataFrame:
    """For each field a household's latest batch sets, return its ``last`` write and the last one from an ``earlier`` batch."""
    latest_batches = accepted.groupBy(HOUSEHOLD).agg(F.max("batch_id").alias("latest"))
    field_structs = [
        F.when(
            modifies_field(field),
            F.expr(f"struct('{field}' as field, {field} as text)"),
        )
        for field in EDITABLE_FIELDS
    ]
    writes = accepted.select(
        *TRANSACTION_KEYS, "batch_id", "edit_no", F.inline(F.array(*field_structs))
    ).dropna(subset="field")
    return (
        look_up(writes, latest_batches, [HOUSEHOLD], "inner")
        .groupBy(*TRANSACTION_KEYS, "field")
        .agg(
            F.expr(
                "max(struct(batch_id, edit_no, text)) filter (where batch_id = latest) as last"
            ),
            F.expr(
                "max(struct(batch_id, edit_no, text)) filter (where batch_id < latest) as earlier"
            ),
        )
        .filter("last is not null")
    )


def build_undo_plan(
    accepted: DataFrame, ledger: DataFrame, categories: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return each field set by a household's latest batch of ``accepted`` edits, with its old value and a ``verdict``.

    ``ledger`` is the state before any edits. A field is ``stuck`` if no valid edit can restore its old value,
    either because that value fails validation or because it is blank and the service cannot clear the field.
    """
    writes = share(_get_latest_writes(share(accepted)))
    ledger_value = F.coalesce(
        *[_if_field(field, F.col(field)) for field in EDITABLE_FIELDS]
    )
    old_value = F.when(F.isnull("earlier"), ledger_value).otherwise(
        F.col("earlier.text")
    )
    changes = writes.join(
        get_last_ledger_rows(ledger, writes, *EDITABLE_FIELDS),
        list(TRANSACTION_KEYS),
        "left",
    ).select(
        HOUSEHOLD,
        F.col(TXN_KEY).alias("txn_id"),
        "field",
        "last.batch_id",
        "last.edit_no",
        empty_as_null("last.text").alias("new_value"),
        empty_as_null(old_value).alias("old_value"),
        F.expr("nvl2(earlier, 'edit', nvl2(row_no, 'ledger', 'none')) as old_source"),
    )
    undo_edit_cols = {
        field: _if_field(field, F.col("old_value")) for field in EDITABLE_FIELDS
    } | {"present": F.array("field")}
    verdict_conditions = (
        F.col("old_source") == "none",
        ~F.coalesce(
            *[
                _if_field(field, differs(field, "old_value", "new_value"))
                for field in EDITABLE_FIELDS
            ]
        ),
        F.isnotnull("reject_field")
        | (F.col("field").isin(*NON_CLEARABLE_FIELDS) & ~is_not_blank("old_value")),
        F.lit(True),
    )
    validated = validate_edits(
        share(changes).withColumns(undo_edit_cols), categories, tags
    )
    return validated.select(
        *changes.columns,
        F.coalesce(*map(F.when, verdict_conditions, VERDICTS)).alias("verdict"),
    )


def build_undo_edits(plan: DataFrame) -> DataFrame:
    """Build one edit file record for each transaction with fields to undo.

    A CSV edit includes every column in its file. The old values are therefore written as user columns, so that each
    distinct set of fields gets its own file.
    """
    position = F.array_position(F.lit(list(EDITABLE_FIELDS)), F.col("field")).cast(
        "int"
    )
    user_column = make_user_column(
        position,
        collection_literal(HEADERS, "map<string,string>")[F.col("field")],
        F.col("old_value"),
    )
    by_transaction = plan.filter("verdict = 'undo'").groupBy(
        HOUSEHOLD, F.col("txn_id").alias(HEADERS["txn_id"])
    )
    return by_transaction.agg(
        F.sort_array(F.collect_list(user_column)).alias(USER_COLUMNS)
    )
