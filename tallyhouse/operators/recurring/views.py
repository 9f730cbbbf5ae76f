"""Output tables for the recurring-spend report.

A household has at most ``top`` candidates and 37 months, so window partitions and collected arrays over them are bounded.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum, month_label, round_score
from tallyhouse.functions.text import label
from tallyhouse.operators.keyed import look_up
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.operators.recurring.options import RecurringOptions
from tallyhouse.operators.recurring.scoring import SAVING_COLUMNS
from tallyhouse.operators.recurring.selection import audit_terms
from tallyhouse.operators.recurring.series import build_spend_aggregates
from tallyhouse.schema import HOUSEHOLD, MONEY_SUM_TYPE
from tallyhouse.sources.terms import TermLine

NUM_TOP_MERCHANTS = 5

_RATIO_COLUMNS = "coverage gap_cv amount_cv price_change category_focus cadence_score recency amount_signal".split()


def _rank_in_household(*order: Column | str) -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy(HOUSEHOLD).orderBy(*order))
        .cast("bigint")
    )


def action_plan(candidates: DataFrame) -> DataFrame:
    """Select each candidate's recommended action, merchant details, estimated savings and supporting metrics."""
    action_cols = "pos priority optimization_type action_code advice".split()
    merchant_cols = (
        "merchant group_name top_categories selection_type selection_match".split()
    )
    spend_cols = [
        "opportunity_score",
        "estimated_annual",
        *SAVING_COLUMNS,
        "trailing_12",
        "recent_average",
    ]
    metric_cols = "cadence status confidence stability typical_amount price_change last_amount last_date".split()
    return candidates.select(
        HOUSEHOLD, *action_cols, *merchant_cols, *spend_cols, *metric_cols
    )


def build_candidate_sheet(candidates: DataFrame) -> DataFrame:
    """Reorder the candidate columns so the action plan columns come first."""
    leading_cols = action_plan(candidates).columns
    return candidates.select(
        *leading_cols,
        *[name for name in candidates.columns if name not in leading_cols],
    )


def candidate_rows(
    expenses: DataFrame, candidates: DataFrame, options: RecurringOptions
) -> DataFrame:
    """Inner join expenses to candidates on the series key, adding the candidate ID and opportunity score."""
    lookup_df = candidates.select(
        *options.series_key, "candidate_id", "opportunity_score"
    )
    return look_up(expenses, lookup_df, options.series_key, "inner")


def group_summary(candidates: DataFrame) -> DataFrame:
    """Aggregate candidates by group and list each group's top merchants. Rounded values are summed as exact decimals."""

    def exact_sum(column: Column) -> Column:
        return F.sum(column.cast(MONEY_SUM_TYPE)).cast("double")

    sorted_merchants = "sort_array(collect_list(struct(-opportunity_score, -estimated_annual, pos, merchant))).merchant"
    summary_df = candidates.groupBy(HOUSEHOLD, "group_name").agg(
        F.expr("count(*) as candidates"),
        F.expr("count_if(priority = 'High') as high_priority"),
        exact_sum(F.col("estimated_annual")).alias("estimated_annual"),
        exact_sum(round_score("saving_25", 2)).alias("saving_25"),
        exact_sum(F.col("opportunity_score")).alias("opportunity_score"),
        (exact_sum(F.col("confidence")) / F.count("*")).alias("mean_confidence"),
        F.expr(
            f"array_join(slice({sorted_merchants}, 1, {NUM_TOP_MERCHANTS}), ', ') as top_merchants"
        ),
    )
    rank = _rank_in_household(
        F.desc("opportunity_score"), F.desc("estimated_annual"), "group_name"
    )
    return summary_df.select(
        HOUSEHOLD, "group_name", rank.alias("pos"), *summary_df.columns[2:]
    )


def category_summary(
    candidate_expenses: DataFrame, options: RecurringOptions
) -> DataFrame:
    """Aggregate recent, trailing twelve-month and total candidate spend by category."""
    # Both collected sets are bounded: merchants by the candidate count, and months by the lookback period.
    summary_df = candidate_expenses.groupBy(HOUSEHOLD, "group_name", "category").agg(
        F.expr("bigint(size(collect_set(merchant))) as merchants"),
        F.expr("count(*) as txn_count"),
        F.expr("size(collect_set(trunc(txn_date, 'month'))) as months_seen"),
        *reversed(build_spend_aggregates(options)),
        F.expr("max(txn_date) as last_date"),
    )
    order = [F.desc("trailing_12"), F.desc("lookback_spend"), "group_name", "category"]
    return with_row_number(summary_df, [HOUSEHOLD], order).select(
        *summary_df.columns[:3], "pos", *summary_df.columns[3:]
    )


def monthly_trend(
    candidate_expenses: DataFrame, options: RecurringOptions
) -> DataFrame:
    """Return monthly spend per candidate, zero-filled for every month in which the household paid any candidate."""
    key = [*options.series_key, "candidate_id", "opportunity_score"]
    monthly_df = candidate_expenses.groupBy(
        *key, F.trunc("txn_date", "month").alias("month")
    ).agg(money_sum("flow").alias("spend"))
    series_df = monthly_df.groupBy(*key).agg(
        F.map_from_entries(F.collect_list(F.struct("month", "spend"))).alias(
            "by_month"
        ),
        money_sum("spend").alias("series_total"),
    )
    months = F.collect_list(F.map_keys("by_month")).over(Window.partitionBy(HOUSEHOLD))
    order = [
        F.desc("opportunity_score"),
        F.desc("series_total"),
        options.selected_column,
        "merchant",
    ]
    return (
        series_df.withColumns(
            {
                "pos": _rank_in_household(*order),
                "months": F.array_distinct(F.flatten(months)),
            }
        )
        .withColumn("month", F.explode("months"))
        .select(
            *options.series_key,
            month_label("month").alias("txn_month"),
            F.expr("coalesce(try_element_at(by_month, month), 0) as spend"),
            "series_total",
            "pos",
            "candidate_id",
        )
    )


def transactions(candidate_expenses: DataFrame, options: RecurringOptions) -> DataFrame:
    """Return the candidates' transactions, numbered by series and then by date descending."""
    order = [
        options.selected_column,
        "merchant",
        F.desc("txn_date"),
        F.desc("flow"),
        "row_no",
    ]
    output_cols = "merchant group_name txn_id txn_date account category amount flow tags notes".split()
    numbered_df = with_row_number(
        candidate_expenses.withColumn("tags", label("tags")), [HOUSEHOLD], order
    )
    return numbered_df.select("row_no", "pos", "candidate_id", HOUSEHOLD, *output_cols)


def run_summary(
    anchors: DataFrame,
    expenses: DataFrame,
    series: DataFrame,
    candidates: DataFrame,
    terms: Sequence[TermLine],
    options: RecurringOptions,
) -> DataFrame:
    """Summarise the run per household: row counts at each stage, date range, matched values and unmatched terms."""
    counts_df = expenses.groupBy(HOUSEHOLD, options.selected_column).agg(
        F.count("*").alias("txn_count")
    )
    # Deduplicate matched values and unmatched terms, keeping the lowest term line number for ordering.
    audit_df = (
        audit_terms(counts_df, terms, options)
        .withColumns(
            {
                "matched": F.expr("txn_count > 0"),
                "name": F.expr("if(txn_count > 0, matched_value, term)"),
            }
        )
        .groupBy(HOUSEHOLD, "matched", "name")
        .agg(F.min("line_no").alias("line_no"), F.max("txn_count").alias("txn_count"))
    )

    def build_name_list_sql(condition: str) -> str:
        return f"array_join(sort_array(collect_list(if({condition}, struct(line_no, name), null))).name, ', ')"

    match_summary_df = audit_df.groupBy(HOUSEHOLD).agg(
        F.expr("sum(txn_count) as rows_analyzed"),
        F.expr(f"{build_name_list_sql('matched')} as matched_{options.selection}"),
        F.expr(f"{build_name_list_sql('not matched')} as unmatched_terms"),
    )
    summary_df = anchors.join(match_summary_df, HOUSEHOLD, "left")
    for name, df in (("series_count", series), ("candidate_count", candidates)):
        summary_df = summary_df.join(
            df.groupBy(HOUSEHOLD).agg(F.count("*").alias(name)), HOUSEHOLD, "left"
        )
    count_cols = ("rows_analyzed", "series_count", "candidate_count")
    all_terms = ", ".join(dict.fromkeys(term.text for term in terms))
    text_defaults = {f"matched_{options.selection}": "", "unmatched_terms": all_terms}
    start_date = F.add_months("anchor_date", -options.lookback_months).alias(
        "start_date"
    )
    filled_df = summary_df.fillna(dict.fromkeys(count_cols, 0) | text_defaults)
    return filled_df.select(
        HOUSEHOLD, "rows_read", *count_cols, start_date, "anchor_date", *text_defaults
    )


def build_settings_table(summary: DataFrame, options: RecurringOptions) -> DataFrame:
    """Unpivot the run summary and options into numbered ``setting`` and ``value`` rows."""
    value_exprs = {name: f"string({name})" for name in summary.columns[1:]}
    value_exprs |= {
        name: f"'{value}'"
        for name, value in (
            asdict(options) | {"selection": options.selection_type}
        ).items()
    }
    stack_args = ", ".join(
        f"{position}, '{name}', {value}"
        for position, (name, value) in enumerate(value_exprs.items(), 1)
    )
    return summary.selectExpr(
        HOUSEHOLD, f"stack({len(value_exprs)}, {stack_args}) as (pos, setting, value)"
    )


def round_for_display(df: DataFrame) -> DataFrame:
    """Round double columns for display: ratios to three decimal places, and amounts and scores to two."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {
            name: round_score(name, 3 if name in _RATIO_COLUMNS else 2)
            for name in double_cols
        }
    )
