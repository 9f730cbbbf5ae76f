"""Spending and income by tag. A transaction counts in full for each of its tags."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import SetupError
from tallyhouse.functions.numbers import to_cents, money_sum
from tallyhouse.operators.cleaning import (
    get_typed_column,
    evaluate_once,
    explode_tags,
    with_amount_or_zero,
    with_labels,
    filter_valid_rows,
)
from tallyhouse.operators.keyed import look_up
from tallyhouse.operators.ordered import with_row_number, with_row_numbers
from tallyhouse.operators.reports.sheets import (
    ACTIVITY_MEASURES,
    sum_sheets,
    with_activity_measures,
)
from tallyhouse.schema import HOUSEHOLD

BREAKDOWN_SHEETS = {
    "year": ("tag", "txn_year"),
    "merchant": ("tag", "merchant"),
    "category": ("tag", "category"),
}
DETAIL_COLUMNS = (
    "row_no tag txn_id txn_date account merchant raw_name amount category notes".split()
)


def count_rows_by_period(
    ledger: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Return the ``rows`` count and latest ``txn_date`` per household and year, splitting years at the given dates.

    Each bucket lies entirely inside or outside any report period, so the result can replace the ledger when computing
    periods and counting their rows.
    """
    dated = evaluate_once(
        ledger.select(HOUSEHOLD, "txn_date"), day=get_typed_column(ledger, "txn_date")
    )
    bucket_keys = (
        F.year("day"),
        F.col("day") >= F.lit(start_date),
        F.col("day") <= F.lit(end_date),
    )
    buckets = dated.groupBy(HOUSEHOLD, *bucket_keys).agg(
        F.max("day").alias("txn_date"), F.count("*").alias("rows")
    )
    return buckets.select(HOUSEHOLD, "txn_date", "rows")


def compute_date_windows(
    ledger: DataFrame,
    lookback_years: int = 3,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Compute each household's report period. By default it starts on a January 1 and ends on the latest transaction."""
    if lookback_years < 1:
        raise SetupError("the lookback must be at least one year")
    if start_date and end_date and start_date > end_date:
        raise SetupError(f"the start {start_date} lies after the end {end_date}")
    end_expr = (
        F.lit(end_date) if end_date else F.max(get_typed_column(ledger, "txn_date"))
    )
    end_dates = ledger.groupBy(HOUSEHOLD).agg(end_expr.alias("end_date"))
    start_expr = (
        F.lit(start_date)
        if start_date
        else F.expr(f"make_date(year(end_date) - {lookback_years - 1}, 1, 1)")
    )
    return end_dates.withColumn("start_date", start_expr)


def in_window(ledger: DataFrame, windows: DataFrame) -> DataFrame:
    """Filter to rows dated within their household's report period, inclusive of both bounds."""
    joined = look_up(
        filter_valid_rows(ledger, "txn_date"), windows, [HOUSEHOLD], "inner"
    )
    return joined.filter("txn_date between start_date and end_date")


def get_tagged_rows(ledger: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per transaction and distinct tag in the report period, with the period's ``end_year``."""
    rows = with_amount_or_zero(in_window(ledger.filter("tags <> ''"), windows))
    labelled = with_labels(
        rows, ("account", "merchant", "raw_name", "category", "notes")
    )
    end_year = F.year("end_date").alias("end_year")
    return explode_tags(labelled, distinct=True).select(
        HOUSEHOLD, *DETAIL_COLUMNS, end_year
    )


def _aggregate_by_tag_with_total(tagged: DataFrame, *measures: Column) -> DataFrame:
    household_keys = [HOUSEHOLD, "end_year"]
    grouped = tagged.groupingSets(
        [[*household_keys, "tag"], household_keys], *household_keys, "tag"
    )
    return grouped.agg(F.expr("grouping(tag) = 1 as is_total"), *measures).fillna(
        {"tag": ""}
    )


def build_tag_summary(tagged: DataFrame) -> DataFrame:
    """Compute summary statistics per tag, ranked by descending gross amount. The total row has only additive measures."""
    non_additive_measures = {
        "mean_amount": F.avg(to_cents("amount")) / 100,
        "min_amount": F.min("amount"),
        "max_amount": F.max("amount"),
        "first_date": F.min("txn_date"),
        "last_date": F.max("txn_date"),
    }
    summary = _aggregate_by_tag_with_total(
        with_activity_measures(tagged, count_only_identified=True),
        F.sum("txn_count").alias("txn_count"),
        money_sum("net_amount").alias("net_amount"),
        money_sum("gross_amount").alias("gross_amount"),
        *[measure.alias(name) for name, measure in non_additive_measures.items()],
    ).withColumns(
        {name: F.expr(f"if(is_total, null, {name})") for name in non_additive_measures}
    )
    ranked = with_row_number(
        summary,
        [HOUSEHOLD],
        ["is_total", F.desc("gross_amount"), F.desc("txn_count"), "tag"],
    )
    return ranked.select(
        HOUSEHOLD, "tag", "is_total", "pos", *ACTIVITY_MEASURES, *non_additive_measures
    )


def build_tag_year_pivot(tagged: DataFrame, num_years: int = 3) -> DataFrame:
    """Pivot net amount per tag by year. End years vary by household, so ``net_1`` is the year before ``end_year``."""
    net_exprs = {
        f"net_{offset}": money_sum(
            "amount", F.expr(f"end_year - year(txn_date) = {offset}")
        )
        for offset in range(num_years)
    }
    pivot = _aggregate_by_tag_with_total(
        tagged,
        *[expr.alias(name) for name, expr in net_exprs.items()],
        money_sum("amount").alias("total"),
    )
    ranked = with_row_number(pivot, [HOUSEHOLD], ["is_total", F.desc("total"), "tag"])
    return ranked.select(
        HOUSEHOLD, "tag", "is_total", "pos", "end_year", *net_exprs, "total"
    )


def build_tag_breakdowns(tagged: DataFrame) -> DataFrame:
    """Compute each tag's counts and totals by year, by merchant and by category, in long format."""
    rows = with_activity_measures(tagged, count_only_identified=True).withColumn(
        "txn_year", F.expr("string(year(txn_date))")
    )
    return sum_sheets(rows, BREAKDOWN_SHEETS, ACTIVITY_MEASURES)


def _get_detail_sort_orders() -> dict[str, list[Column | str]]:
    abs_amount_desc = F.desc(F.abs("amount"))
    date_desc = F.desc("txn_date")
    return {
        "by_amount": ["tag", abs_amount_desc, date_desc, "merchant", "row_no"],
        "by_merchant": ["tag", "merchant", date_desc, abs_amount_desc, "row_no"],
        "by_date": ["tag", date_desc, abs_amount_desc, "merchant", "row_no"],
    }


def build_sorted_details(tagged: DataFrame) -> dict[str, DataFrame]:
    """Return each tag's transactions in three sort orders: by absolute amount, by merchant and by date."""
    rows = tagged.select(HOUSEHOLD, *DETAIL_COLUMNS)
    return {
        f"detail_{name}": rows.orderBy(HOUSEHOLD, *sort_keys)
        for name, sort_keys in _get_detail_sort_orders().items()
    }


def tag_detail(tagged: DataFrame) -> DataFrame:
    """Return each tag's transactions with their row number in each sort order of :func:`build_sorted_details`."""
    sort_orders = {
        f"pos_{name}": sort_keys
        for name, sort_keys in _get_detail_sort_orders().items()
    }
    key_cols = ["row_no", "tag", "txn_date", "merchant", "amount"]
    return with_row_numbers(
        tagged.select(HOUSEHOLD, *DETAIL_COLUMNS), [HOUSEHOLD], key_cols, sort_orders
    )
