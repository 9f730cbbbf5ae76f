"""Amounts by year, pivoted against every report dimension."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import parse_date
from tallyhouse.functions.matching import matches_any
from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.cleaning import (
    evaluate_once,
    with_amount_or_zero,
    with_labels,
)
from tallyhouse.operators.dimensions import attach_group
from tallyhouse.operators.reports.sheets import FINEST_GRAIN, sum_ledger_sheets
from tallyhouse.schema import MONEY_SUM_TYPE


def aggregate_yearly_amounts(
    ledger: DataFrame,
    categories: DataFrame,
    exclude_groups: Sequence[str] = (),
    exclude_categories: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the ledger by year and all report dimensions. The result is small enough to persist and feeds every pivot.

    Rows whose group or category contains an exclusion term are flagged as ``excluded``.
    """
    rows = evaluate_once(
        with_amount_or_zero(ledger), txn_year=F.year(parse_date("txn_date"))
    )
    count_exprs = F.count("*").alias("rows"), F.count("txn_year").alias("dated_rows")
    aggregated = rows.groupBy(*FINEST_GRAIN, "txn_year").agg(
        *count_exprs, money_sum("amount").alias("amount")
    )
    is_excluded = matches_any("group_name", exclude_groups) | matches_any(
        "category", exclude_categories
    )
    return with_labels(
        attach_group(aggregated, categories).withColumn("excluded", is_excluded)
    )


def collect_included_years() -> Column:
    """Return an aggregate expression listing the years of non-excluded amounts, space-separated and newest first.

    Years have four digits, which bounds the size of the collected set.
    """
    return F.expr(
        "array_join(sort_array(collect_set(if(not excluded, txn_year, null)), false)::array<string>, ' ')"
    )


def yearly_pivots(amounts: DataFrame, years: Sequence[int]) -> DataFrame:
    """Build every sheet with one column per year and a ``total`` across those years.

    ``years`` selects columns and does not filter rows: a key that is active only in other years still appears, with zeros.
    """
    year_cols = {
        f"y{year}": F.when(F.col("txn_year") == year, F.col("amount"))
        for year in map(int, years)
    }
    included = amounts.filter("dated_rows > 0 and not excluded").withColumns(year_cols)
    pivots = sum_ledger_sheets(included, list(year_cols) or ["rows"]).drop("rows")
    return pivots.withColumn(
        "total", F.expr(f"cast({' + '.join(year_cols) or 0} as {MONEY_SUM_TYPE})")
    )
