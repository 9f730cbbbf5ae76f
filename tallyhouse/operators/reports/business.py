"""Accounting report for selected category groups in one fiscal year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import collection_literal
from tallyhouse.operators.cleaning import with_labels, with_types
from tallyhouse.operators.dimensions import in_groups
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.operators.reports.sheets import (
    ACTIVITY_MEASURES,
    FINEST_GRAIN,
    sum_ledger_sheets,
    sum_sheets,
    with_activity_measures,
)
from tallyhouse.operators.reports.totals import get_dated_amounts
from tallyhouse.runtime.sizing import share
from tallyhouse.schema import HOUSEHOLD


def business_rows(
    ledger: DataFrame, categories: DataFrame, groups: Sequence[str], fiscal_year: int
) -> DataFrame:
    """Return the fiscal year's rows with a valid amount, once for each of ``groups`` that lists their category."""
    # Every date format contains the last two digits of the year, so this prefilter can be pushed down to the scan.
    prefiltered = ledger.filter(F.col("txn_date").contains(f"{fiscal_year % 100:02d}"))
    rows = get_dated_amounts(in_groups(prefiltered, categories, groups)).filter(
        F.col("txn_year") == fiscal_year
    )
    return with_labels(rows).drop("txn_year", "hidden", "needs_review")


def typed_business_rows(
    typed: DataFrame, categories: DataFrame, groups: Sequence[str], fiscal_year: int
) -> DataFrame:
    """Like :func:`business_rows`, for a cleaned ledger. If it is partitioned by year, other years are pruned."""
    rows = typed.filter(F.col("txn_year") == fiscal_year).dropna(subset="amount")
    return in_groups(rows, categories, groups).drop(
        "txn_year", "hidden", "needs_review", "invalid_fields"
    )


def build_business_summary(
    rows: DataFrame, ledger: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Compute counts and totals for every sheet. The group sheet is zero-filled for every household and group."""
    agg_exprs = [F.sum(name).alias(name) for name in ACTIVITY_MEASURES]
    activity = share(
        with_activity_measures(rows, count_only_identified=False)
        .groupBy(*FINEST_GRAIN, "group_name")
        .agg(*agg_exprs)
    )
    group_col = F.explode(collection_literal(list(groups), "array<string>")).alias(
        "group_name"
    )
    households = ledger.select(HOUSEHOLD).distinct()
    zero_rows = households.select(HOUSEHOLD, group_col).withColumns(
        dict.fromkeys(ACTIVITY_MEASURES, F.lit(0))
    )
    group_sheet = sum_sheets(
        activity.select(*zero_rows.columns).union(zero_rows),
        {"group": ["group_name", None]},
        ACTIVITY_MEASURES,
    )
    return group_sheet.unionByName(
        sum_ledger_sheets(activity, ACTIVITY_MEASURES).filter("sheet <> 'group'")
    )


def build_business_detail(rows: DataFrame) -> DataFrame:
    """Return the transactions, numbered in group, category, date and merchant order. Extra columns are preserved."""
    sort_keys = [
        F.lower("group_name"),
        "group_name",
        "category",
        "txn_date",
        "merchant",
        "row_no",
    ]
    return with_row_number(
        with_types(rows, ("txn_id", "tags", "notes", "raw_name")),
        [HOUSEHOLD],
        sort_keys,
    )
