"""Compute all sheets of a report in a single aggregation.

A report is stored in long format: one table with a ``sheet`` column and the keys ``key1``, ``key2``, ..., which are
empty where a sheet does not use them or a row rolls them up. Total rows are flagged by ``is_total`` rather than by
a label, so they cannot be confused with a merchant called "Total".
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.cleaning import explode_tags
from tallyhouse.runtime.sizing import is_small, partitions_for_row_count
from tallyhouse.schema import HOUSEHOLD

Sheets = Mapping[str, Sequence[str]]
Layout = tuple[str, Sequence[str | None]]

LEDGER_SHEETS = {
    "group": ("group_name",),
    "group_category": ("group_name", "category"),
    "merchant": ("merchant",),
    "category": ("category",),
    "account": ("account",),
    "account_group": ("account", "group_name"),
    "account_category": ("account", "category"),
    "merchant_category": ("merchant", "category"),
    "merchant_account": ("merchant", "account"),
}
TAG_SHEETS = {"tag": ("tag",), "tag_category": ("tag", "category")}

# The columns from which the keys of all the sheets above can be derived.
FINEST_GRAIN = (HOUSEHOLD, "category", "merchant", "account", "tags")

ACTIVITY_MEASURES = ("txn_count", "net_amount", "gross_amount")


def with_activity_measures(df: DataFrame, *, count_only_identified: bool) -> DataFrame:
    """Add each row's contribution to the transaction count and to the net and gross amounts."""
    count_expr = "if(txn_id <> '', 1, 0)" if count_only_identified else "1"
    return df.selectExpr(
        "*",
        f"{count_expr} as txn_count",
        "amount as net_amount",
        "abs(amount) as gross_amount",
    )


def sum_layouts(
    df: DataFrame, layouts: Sequence[Layout], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` per household for each layout: a sheet name and its key columns, with None for a rolled-up key.

    Layouts that group by the same columns, in any order, share one grouping set.
    """
    dimensions = list(dict.fromkeys(key for _, keys in layouts for key in keys if key))
    max_keys = max(len(keys) for _, keys in layouts)
    structs_by_set = defaultdict(list)
    for sheet, keys in layouts:
        padded_keys = [*keys, *[None] * (max_keys - len(keys))]
        fields = ", ".join(
            f"""{key or "''"} as key{i}""" for i, key in enumerate(padded_keys, 1)
        )
        grouping_set = tuple(name for name in dimensions if name in keys)
        structs_by_set[grouping_set].append(
            f"struct('{sheet}' as sheet, {fields}, {not grouping_set} as is_total)"
        )

    def get_grouping_id(grouping_set: Sequence[str]) -> int:
        return sum(
            2**bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in grouping_set
        )

    dtypes = dict(df.dtypes)
    agg_exprs = [
        (money_sum(name) if dtypes[name].startswith("decimal") else F.sum(name)).alias(
            name
        )
        for name in measures
    ]
    aggregated = df.groupingSets(
        [[HOUSEHOLD, *cols] for cols in structs_by_set], HOUSEHOLD, *dimensions
    ).agg(F.grouping_id().alias("_set"), *agg_exprs)
    when_clauses = " ".join(
        f"when {get_grouping_id(cols)} then array({', '.join(structs_by_set[cols])})"
        for cols in structs_by_set
    )
    return aggregated.selectExpr(
        HOUSEHOLD, f"inline(case _set {when_clauses} end)", *measures
    )


def sum_sheets(df: DataFrame, sheets: Sheets, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` by the keys of each sheet, adding a total row per household and sheet."""
    return sum_layouts(
        df, [*sheets.items(), *((sheet, ()) for sheet in sheets)], measures
    )


def sum_ledger_sheets(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the nine ledger sheets and the two tag sheets. Each entry in a row's tag list gets the full amount.

    The input is read twice and fanned out to every sheet, so it should be pre-aggregated at the finest grain. A task
    holds several aggregates per input row, so a large input is range-partitioned by row count rather than byte size.
    """
    if not is_small(df):
        df = df.repartitionByRange(partitions_for_row_count(df), HOUSEHOLD, "merchant")
    tag_sheets = sum_sheets(explode_tags(df), TAG_SHEETS, measures)
    return sum_sheets(df, LEDGER_SHEETS, measures).unionByName(tag_sheets)


def sort_sheets(
    report: DataFrame, num_partitions: int, *, fold_keys: bool = True
) -> DataFrame:
    """Sort a long-format report by sheet and household, then by ``pos`` if present, or else by keys with totals last."""
    keys = [name for name in report.columns if name.startswith("key")]
    key_order = ["is_total", *(map(F.lower, keys) if fold_keys else ()), *keys]
    sort_keys = [
        "sheet",
        HOUSEHOLD,
        *(["pos"] if "pos" in report.columns else key_order),
    ]
    return report.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def split_sheets(report: DataFrame, sheets: Sheets) -> dict[str, DataFrame]:
    """Split a long-format report into one table per sheet with named key columns, preserving row order."""
    measures = [
        name
        for name in report.columns
        if name not in (HOUSEHOLD, "sheet") and not name.startswith("key")
    ]
    tables = {}
    for sheet, keys in sheets.items():
        key_aliases = [f"key{i} as {key}" for i, key in enumerate(keys, 1)]
        tables[sheet] = report.filter(f"sheet = '{sheet}'").selectExpr(
            HOUSEHOLD, *key_aliases, *measures
        )
    return tables
