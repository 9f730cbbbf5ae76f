"""Metrics for a *series*: one household's payments to one merchant in one group or category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_cents, money_sum
from tallyhouse.operators.ordered import (
    aggregate_with_median,
    top_n_per_group,
    with_lag_lead,
)
from tallyhouse.operators.recurring.options import RecurringOptions
from tallyhouse.schema import BLANK, MONEY_TYPE

NUM_TOP_VALUES = 3


def with_derived_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from SQL expressions, each of which may reference the columns defined before it.

    A literal such as ``0.35D`` is a double. Without the suffix it would be a decimal, and division would be rounded.
    """
    return df.selectExpr(
        "*", *[f"{expression} as {name}" for name, expression in expressions.items()]
    )


def payment_gaps(expenses: DataFrame, options: RecurringOptions) -> DataFrame:
    """Number the payments in each series and add the days elapsed and amount change since the previous payment."""
    payments_df = expenses.select("row_no", *options.series_key, "txn_date", "flow")
    lag_specs = {"_date": ("txn_date", -1), "_flow": ("flow", -1)}
    return with_lag_lead(
        payments_df, options.series_key, ["txn_date", "row_no"], lag_specs, "payment_no"
    ).selectExpr(
        *payments_df.columns,
        "payment_no",
        "datediff(txn_date, _date) as gap_days",
        f"cast(flow - _flow as {MONEY_TYPE}) as flow_change",
    )


def build_spend_aggregates(options: RecurringOptions) -> list[Column]:
    """Build aggregates for total lookback spend, trailing twelve-month spend and the recent monthly average."""

    def sum_trailing_spend(months: int) -> Column:
        return money_sum(
            "flow", F.expr(f"txn_date >= add_months(anchor_date, -{months})")
        )

    return [
        money_sum("flow").alias("lookback_spend"),
        sum_trailing_spend(12).alias("trailing_12"),
        (
            sum_trailing_spend(options.recent_months).cast("double")
            / options.recent_months
        ).alias("recent_average"),
    ]


def _build_calendar_aggregates(options: RecurringOptions) -> list[Column]:
    # The lookback spans at most about 1,100 days, which bounds collect_set regardless of the payment count.
    aggregates = [
        "count(*) as txn_count",
        "sort_array(collect_set(txn_date)) as _days",
        "max(anchor_date) as anchor_date",
    ]
    if "group_name" not in options.series_key:
        aggregates.append("min(group_name) as group_name")
    return [F.expr(aggregate) for aggregate in aggregates]


def _with_timing(aggregated_df: DataFrame, options: RecurringOptions) -> DataFrame:
    """Filter to series that meet the minimum payment and month counts, and add payment gap statistics.

    Gaps are derived from the distinct dates, since each additional payment on the same date adds a gap of 0. This
    avoids sorting a series' rows or shuffling them to a single partition.
    """

    def build_gap_sql(rank: str) -> str:
        return f"coalesce(get(_gaps, int(greatest({rank} - 1 - (txn_count - size(_days)), -1))), 0)"

    df = with_derived_columns(
        aggregated_df,
        months_seen="size(array_distinct(transform(_days, day -> trunc(day, 'month'))))",
    )
    return with_derived_columns(
        df.filter(
            f"txn_count >= {options.min_occurrences} and months_seen >= {options.min_months}"
        ),
        first_date="_days[0]",
        last_date="element_at(_days, -1)",
        idle_days="datediff(anchor_date, last_date)",
        _months="12 * (year(anchor_date) - year(first_date)) + month(anchor_date) - month(first_date) + 1",
        coverage=f"months_seen / least(_months, {options.lookback_months})",
        _gaps="sort_array(transform(slice(_days, 2, size(_days)), (day, index) -> datediff(day, _days[index])))",
        median_gap=f"({build_gap_sql('txn_count div 2')} + {build_gap_sql('(txn_count + 1) div 2')}) / 2",
        _gap_squares="aggregate(_gaps, 0D, (sum, gap) -> sum + gap * gap)",
        _scatter="(txn_count - 1) * _gap_squares - pow(datediff(last_date, first_date), 2)",
        gap_cv="if(median_gap = 0, 0D, sqrt(_scatter) / ((txn_count - 1) * median_gap))",
    ).drop("_days", "_months", "_gaps", "_gap_squares", "_scatter")


def compute_series_timing(expenses: DataFrame, options: RecurringOptions) -> DataFrame:
    """Compute the payment count, month coverage and gap statistics for each series."""
    return _with_timing(
        expenses.groupBy(*options.series_key).agg(*_build_calendar_aggregates(options)),
        options,
    )


def compute_series_metrics(expenses: DataFrame, options: RecurringOptions) -> DataFrame:
    """Compute the :func:`compute_series_timing` metrics plus amount size, stability and trend in the same aggregation."""
    aggregated_df = aggregate_with_median(
        expenses,
        options.series_key,
        to_cents("flow"),
        "_median",
        *_build_calendar_aggregates(options),
        *build_spend_aggregates(options),
        F.expr("min_by(flow, struct(txn_date, row_no)) as first_amount"),
        F.expr("max_by(flow, struct(txn_date, row_no)) as last_amount"),
        F.sum(F.pow(to_cents("flow"), 2)).alias("_squares"),
        F.stddev_pop(to_cents("flow")).alias("_deviation"),
    )
    # Sums of integer cents are exact in a double below 2^53 regardless of row order, so a variation equal to the
    # tolerance is classified deterministically. Larger series fall back to the more numerically stable stddev_pop.
    return with_derived_columns(
        _with_timing(aggregated_df, options),
        typical_amount="_median / 100",
        mean_amount="double(lookback_spend) / txn_count",
        _scatter="txn_count * _squares - pow(double(lookback_spend * 100), 2)",
        amount_cv="if(txn_count * _squares < pow(2, 53), sqrt(_scatter) / (txn_count * _median), _deviation / _median)",
        stability=f"""case when amount_cv <= {options.amount_tolerance}D then 'Stable'
                           when amount_cv <= {2 * options.amount_tolerance}D then 'Slightly Variable'
                           else 'Variable' end""",
        price_change="double((last_amount - first_amount) * 100) / double(first_amount * 100)",
    ).drop("_median", "_squares", "_deviation", "_scatter")


def with_top_values(
    series: DataFrame, expenses: DataFrame, options: RecurringOptions
) -> DataFrame:
    """Add each series' most frequent categories and accounts, and the share of payments in its top category."""
    key = options.series_key
    counts_df = (
        expenses.unpivot(key, ["category", "account"], "facet", "value")
        .groupBy(*key, "facet", "value")
        .count()
    )
    # Keep one extra value, because the blank label can rank in the top N but is excluded from the list.
    ranked_df = top_n_per_group(
        counts_df, [*key, "facet"], [F.desc("count"), "value"], NUM_TOP_VALUES + 1
    )

    def build_top_values_sql(facet: str) -> str:
        values = f"collect_list(if(facet = '{facet}' and value <> '{BLANK}', struct(pos, value), null))"
        return f"coalesce(nullif(array_join(slice(sort_array({values}).value, 1, {NUM_TOP_VALUES}), ', '), ''), '{BLANK}')"

    top_values_df = ranked_df.groupBy(*key).agg(
        F.expr(f"{build_top_values_sql('category')} as top_categories"),
        F.expr(f"{build_top_values_sql('account')} as top_accounts"),
        F.expr("max(if(facet = 'category', count, 0)) as _commonest"),
    )
    return with_derived_columns(
        series.join(top_values_df, key),
        main_category="substring_index(top_categories, ', ', 1)",
        category_focus="_commonest / txn_count",
    ).drop("_commonest")
