"""Audits of applied or proposed edits: outcomes, change logs, conflicts and impact on totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cells import differs, canonicalize_cell
from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.cleaning import filter_valid_rows
from tallyhouse.operators.dimensions import attach_group
from tallyhouse.operators.edits import has_field, valid_edits, with_delivery_status
from tallyhouse.operators.keyed import filter_rows_with_id
from tallyhouse.operators.merges import get_edited_value, with_edit
from tallyhouse.runtime.sizing import share
from tallyhouse.schema import (
    EDITABLE_FIELDS,
    HOUSEHOLD,
    MONEY_SUM_TYPE,
    TRANSACTION_KEYS,
    TXN_KEY,
)

# Conditions are evaluated in order; the first match determines an edit's outcome.
OUTCOMES = {
    "skipped": "reject_field is not null",
    "unanswered": "attempts = 0",
    "failed": "not delivered",
    "superseded": "ledger_rows is null",
    "unmatched": "ledger_rows = 0",
    "applied": "true",
}


def count_edit_outcomes(
    validated_edits: DataFrame, acks: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count each batch's edits by outcome (see ``OUTCOMES``), along with the ledger rows they patched."""
    edits = share(
        with_delivery_status(
            validated_edits.select(
                "edit_no", "batch_id", *TRANSACTION_KEYS, "reject_field"
            ),
            acks,
        )
    )
    delivered_edits = valid_edits(edits).filter("delivered")
    latest_edits = delivered_edits.groupBy(*TRANSACTION_KEYS).agg(
        F.max("edit_no").alias("edit_no")
    )
    rows_per_txn = filter_rows_with_id(ledger).groupBy(*TRANSACTION_KEYS).count()
    rows_per_edit = latest_edits.join(
        rows_per_txn, list(TRANSACTION_KEYS), "left"
    ).selectExpr("edit_no", "coalesce(count, 0) as ledger_rows")
    when_clauses = " ".join(
        f"when {condition} then '{name}'" for name, condition in OUTCOMES.items()
    )
    return (
        edits.join(rows_per_edit, "edit_no", "left")
        .withColumn("outcome", F.expr(f"case {when_clauses} end"))
        .groupBy(HOUSEHOLD, "batch_id")
        .agg(
            F.expr("count(*) as edit_count"),
            *[F.expr(f"count_if(outcome = '{name}') as {name}") for name in OUTCOMES],
            F.expr("coalesce(sum(ledger_rows), 0) as rows_patched"),
        )
    )


def _normalize_by_field(value_column: str) -> Column:
    return F.coalesce(
        *[
            F.when(F.expr(f"field = '{field}'"), canonicalize_cell(field, value_column))
            for field in EDITABLE_FIELDS
        ]
    )


def build_change_log(ledger: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Return one row per ledger value changed by the latest edits, ignoring spreadsheet reformatting."""
    stack_args = ", ".join(
        f"'{field}', {field}, edit.{field}" for field in EDITABLE_FIELDS
    )
    unpivoted = with_edit(ledger, latest_edits, "inner").selectExpr(
        "row_no",
        HOUSEHOLD,
        f"{TXN_KEY} as txn_id",
        "edit.edit_no",
        "edit.present",
        f"stack({len(EDITABLE_FIELDS)}, {stack_args}) as (field, old_value, new_value)",
    )
    change_conditions = [
        F.when(F.expr(f"field = '{field}'"), differs(field, "old_value", "new_value"))
        for field in EDITABLE_FIELDS
    ]
    return (
        unpivoted.filter("array_contains(present, field)")
        .filter(F.coalesce(*change_conditions))
        .select(
            "row_no", "field", HOUSEHOLD, "txn_id", "edit_no", "old_value", "new_value"
        )
    )


def find_edit_conflicts(validated_edits: DataFrame) -> DataFrame:
    """Return fields where a transaction's valid edits conflict, or where a later edit would silently drop a change."""
    # A sentinel entry with an empty field name represents the whole edit, so the same pass also finds the latest edit.
    entries = [
        F.when(has_field(field), F.expr(f"struct('{field}' as field, {field} as text)"))
        for field in EDITABLE_FIELDS
    ]
    entries.append(F.expr("struct('' as field, '' as text)"))
    field_edits = (
        valid_edits(validated_edits)
        .select(*TRANSACTION_KEYS, "edit_no", F.inline(F.array(*entries)))
        .dropna(subset="field")
    )
    field_stats = (
        field_edits.groupBy(*TRANSACTION_KEYS, "field", _normalize_by_field("text"))
        .agg(F.expr("count(*) as edits"), F.expr("max(edit_no) as edit_no"))
        .groupBy(*TRANSACTION_KEYS, "field")
        .agg(
            F.expr("sum(edits) as edit_count"),
            F.expr("count(*) as value_count"),
            F.expr("max(edit_no) as last_edit_no"),
        )
    )
    latest_edit_no = F.max("last_edit_no").over(Window.partitionBy(*TRANSACTION_KEYS))
    flagged = field_stats.withColumn(
        "discarded", latest_edit_no > F.col("last_edit_no")
    )
    return flagged.filter("value_count > 1 or discarded").withColumnRenamed(
        TXN_KEY, "txn_id"
    )


def compute_impact_on_totals(
    ledger: DataFrame, latest_edits: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the yearly group totals that the edits would change, computing before and after in one ledger pass."""
    fields = ("txn_date", "amount", "category")

    def build_version(edited: bool, before: bool, after: bool) -> Column:
        values = [
            get_edited_value(field).alias(field) if edited else field
            for field in fields
        ]
        return F.struct(
            *values, F.expr(f"{before} as before"), F.expr(f"{after} as after")
        )

    versions = F.when(
        F.isnull("edit.edit_no"),
        F.array(build_version(edited=False, before=True, after=True)),
    ).otherwise(
        F.array(
            build_version(edited=False, before=True, after=False),
            build_version(edited=True, before=False, after=True),
        )
    )
    valid_rows = filter_valid_rows(
        with_edit(ledger, latest_edits).select(HOUSEHOLD, F.inline(versions)),
        "txn_date",
        "amount",
    )
    return (
        attach_group(valid_rows, categories)
        .groupBy(HOUSEHOLD, F.year("txn_date").alias("txn_year"), "group_name")
        .agg(
            *[
                money_sum("amount", F.col(side)).alias(f"net_{side}")
                for side in ("before", "after")
            ]
        )
        .withColumn(
            "net_change", F.expr(f"cast(net_after - net_before as {MONEY_SUM_TYPE})")
        )
        .filter("net_change <> 0")
    )
