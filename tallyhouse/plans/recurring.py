"""Queries for the individual stages and end-to-end results of the recurring-spend analysis."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import reports
from tallyhouse.operators.recurring import calendar, scoring, selection, series, views
from tallyhouse.operators.recurring.analysis import RecurringSpend
from tallyhouse.operators.recurring.options import RecurringOptions
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import HOUSEHOLD
from tallyhouse.sources.books import CATEGORIES, Books, Source

BY_GROUP = RecurringOptions()
BY_CATEGORY = RecurringOptions(selection="categories")

_SERIES = BY_GROUP.series_key
_RANKING = (
    "pos priority opportunity_score estimated_annual confidence status cadence stability typical_amount price_change "
    "txn_count last_date"
).split()
_EVIDENCE = (
    "first_date months_seen coverage idle_days median_gap gap_cv payments_per_year mean_amount amount_cv last_amount "
    "recent_average trailing_12 lookback_spend top_categories top_accounts category_focus category_score"
).split()


def _build_analysis(spark: SparkSession, source: Source) -> RecurringSpend:
    return reports.build_recurring_analysis(Books(spark, source), BY_GROUP)


def recurring_expense_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-hidden expenses from the last 36 months in the selected groups."""
    return _build_analysis(spark, source).selected


def payment_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the days elapsed and the change in amount between consecutive payments."""
    return series.payment_gaps(_build_analysis(spark, source).selected, BY_GROUP)


def recurring_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return the merchants each household pays repeatedly, with payment interval statistics."""
    return series.compute_series_timing(
        _build_analysis(spark, source).selected, BY_GROUP
    ).select(
        *_SERIES,
        "txn_count",
        "months_seen",
        "first_date",
        "last_date",
        "idle_days",
        "coverage",
        "median_gap",
        "gap_cv"
    )


def recurring_cadence(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each recurring charge's cadence and score how closely the payments follow it."""
    cadence_df = scoring.with_cadence(recurring_series(spark, source))
    return cadence_df.select(*_SERIES, "cadence", "payments_per_year", "cadence_score")


def recurring_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each recurring charge's typical amount, stability, price change and recent spend."""
    amount_columns = "typical_amount mean_amount amount_cv stability first_amount last_amount price_change".split()
    metrics_df = series.compute_series_metrics(
        recurring_expense_rows(spark, source), BY_GROUP
    )
    return metrics_df.select(
        *_SERIES, *amount_columns, "lookback_spend", "trailing_12", "recent_average"
    )


def recurring_annual_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Project each recurring charge's annual cost and the savings from reducing it."""
    metrics_df = series.compute_series_metrics(
        recurring_expense_rows(spark, source), BY_GROUP
    )
    return scoring.with_annual_spend(scoring.with_cadence(metrics_df)).select(
        *_SERIES, "annual_spend", *scoring.SAVING_COLUMNS
    )


def recurring_confidence(spark: SparkSession, source: Source) -> DataFrame:
    """Return each recurring charge's activity status and recurrence confidence score."""
    metrics_df = series.compute_series_metrics(
        recurring_expense_rows(spark, source), BY_GROUP
    )
    scored_df = scoring.with_confidence(scoring.with_cadence(metrics_df), BY_GROUP)
    return scored_df.select(
        *_SERIES, "status", "recency", "amount_signal", "confidence"
    )


def recurring_top_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most frequent categories and accounts for each recurring charge."""
    expenses_df = _build_analysis(spark, source).expenses
    top_values_df = series.with_top_values(
        series.compute_series_timing(expenses_df, BY_GROUP), expenses_df, BY_GROUP
    )
    return top_values_df.select(
        *_SERIES, "top_categories", "top_accounts", "main_category", "category_focus"
    )


def recurring_controllability(spark: SparkSession, source: Source) -> DataFrame:
    """Score how much control a household has over each recurring charge, based on keyword matches."""
    scored_df = scoring.with_controllability(recurring_top_values(spark, source))
    return scored_df.select(*_SERIES, *scoring.KEYWORDS, "category_score")


def recurring_opportunity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each recurring charge's opportunity score and priority."""
    scored_df = _build_analysis(spark, source).scored
    return scored_df.select(
        *_SERIES, "confidence", "estimated_annual", "opportunity_score", "priority"
    )


def recurring_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ranked charges with all supporting metrics, so the ranking can be audited."""
    return _build_analysis(spark, source).candidates.select(
        *_SERIES, *_RANKING, *_EVIDENCE
    )


def recurring_spend_report(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each household's recurring expenses in the selected groups by savings opportunity."""
    return reports.recurring_spend_report(
        Books(spark, source), options=BY_GROUP
    ).rows.select(*_SERIES, *_RANKING)


def recurring_spend_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Rank recurring expenses by savings opportunity for categories matching substring or wildcard terms."""
    candidates_df = reports.recurring_spend_report(
        Books(spark, source), options=BY_CATEGORY
    ).rows
    return candidates_df.select(*BY_CATEGORY.series_key, "group_name", *_RANKING)


def realised_savings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the charges ranked now or a year ago, with the actual savings on each since then."""
    return reports.realised_savings_report(Books(spark, source), options=BY_GROUP).rows


def recurring_action_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return the optimization type and recommended action for each ranked charge."""
    plan_df = views.action_plan(_build_analysis(spark, source).candidates)
    return plan_df.select(
        *_SERIES,
        "pos",
        "priority",
        "estimated_annual",
        "optimization_type",
        "action_code",
        "advice"
    )


def recurring_group_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the ranked charges by group and list each group's top merchants."""
    return views.group_summary(_build_analysis(spark, source).candidates)


def recurring_category_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate spend on the ranked charges by category."""
    return views.category_summary(
        _build_analysis(spark, source).candidate_rows, BY_GROUP
    )


def recurring_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly spend for each ranked charge."""
    return views.monthly_trend(
        _build_analysis(spark, source).candidate_rows, BY_GROUP
    ).drop("candidate_id")


def recurring_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the underlying transactions for the ranked charges."""
    return views.transactions(
        replace(_build_analysis(spark, source), with_cells=True).candidate_rows,
        BY_GROUP,
    )


def recurring_run_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the run per household: rows read and analysed, date range, matched groups and candidate count."""
    return reports.recurring_run_summary(
        Books(spark, source), options=BY_GROUP
    ).rows.drop("unmatched_terms")


def bill_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Project due dates of active recurring charges over the next twelve months, with the cumulative amount due."""
    metrics_df = series.compute_series_metrics(
        recurring_expense_rows(spark, source), BY_GROUP
    )
    return calendar.bill_calendar(
        scoring.with_confidence(scoring.with_cadence(metrics_df), BY_GROUP), BY_GROUP
    )


def screen_files_for_recurring(spark: SparkSession, source: Source) -> DataFrame:
    """Report why each record of an uploaded ledger file is included in or excluded from the analysis."""
    return reports.screen_files(Books(spark, source), options=BY_GROUP).rows


def selection_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the groups and categories each selection term matches per household, including unmatched terms."""
    books = Books(spark, source)
    ledger_df = books.ledger()
    expenses_df = selection.get_recent_expenses(
        ledger_df,
        books.read(CATEGORIES),
        selection.get_anchor_dates(ledger_df),
        BY_GROUP,
    )
    counts_df = materialize(
        expenses_df.groupBy(HOUSEHOLD, "group_name", "category").agg(
            F.count("*").alias("txn_count")
        )
    )
    group_audit_df, category_audit_df = (
        selection.audit_terms(counts_df, books.term_lines(options.term_list), options)
        for options in (BY_GROUP, BY_CATEGORY)
    )
    return group_audit_df.union(category_audit_df)
