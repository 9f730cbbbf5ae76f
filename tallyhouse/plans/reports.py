"""Reports on the ledger, its tags and the review backlog."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import reports
from tallyhouse.operators.dimensions import select_groups
from tallyhouse.operators.reports import backlog, balances, business, tags, totals
from tallyhouse.plans.period import AS_OF
from tallyhouse.schema import LEDGER_FIELDS, HOUSEHOLD
from tallyhouse.sources.books import ACCOUNTS, CATEGORIES, PAGES, Books, Source
from tallyhouse.sources.pages import FULL, parse_pages

BUSINESS_GROUP_TERMS = ("business", "travel", "-personal")


def group_net_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute net income or expense per category group and year."""
    return reports.group_net_report(Books(spark, source), as_of_year=AS_OF.year).rows


def yearly_pivot_report(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the last three years' amounts across eleven sheets, excluding transfers and internal adjustments."""
    years = [AS_OF.year - offset for offset in range(3)]
    books = Books(spark, source)
    return reports.yearly_pivot_report(
        books,
        years=years,
        exclude_groups=["transfers"],
        exclude_categories=["internal"],
    ).rows


def business_year_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the reporting year's counts and totals for the business and travel groups across eleven sheets."""
    books = Books(spark, source)
    return reports.business_report(
        books, fiscal_year=AS_OF.year, include_groups=BUSINESS_GROUP_TERMS
    ).rows


def business_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return the underlying transactions for the business report."""
    books = Books(spark, source)
    categories_df = books.read(CATEGORIES)
    groups = select_groups(categories_df, BUSINESS_GROUP_TERMS)
    business_df = business.business_rows(
        books.ledger(), categories_df, groups, AS_OF.year
    )
    detail_columns = (
        "txn_id category account txn_date merchant amount tags notes raw_name".split()
    )
    return business.build_business_detail(business_df).select(
        HOUSEHOLD, "pos", "row_no", "group_name", *detail_columns
    )


def tag_activity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute counts and totals per tag over each household's last three calendar years."""
    return reports.tag_activity_report(Books(spark, source)).rows


def _load_tagged_rows(spark: SparkSession, source: Source) -> DataFrame:
    ledger_df = Books(spark, source).ledger()
    return tags.get_tagged_rows(ledger_df, tags.compute_date_windows(ledger_df))


def tag_year_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the net amount per tag in each of the last three calendar years."""
    return tags.build_tag_year_pivot(_load_tagged_rows(spark, source))


def tag_breakdowns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each tag's counts and totals by year, merchant and category."""
    return tags.build_tag_breakdowns(
        _load_tagged_rows(spark, source)
    ).withColumnRenamed("key1", "tag")


def tag_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tag's transactions with row numbers for sorting by amount, merchant and date."""
    return tags.tag_detail(_load_tagged_rows(spark, source))


def backlog_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute counts and totals for the review queue across seven sheets."""
    return reports.backlog_report(Books(spark, source)).rows


def backlog_count_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate review queue counts, including row and column totals."""
    return backlog.build_count_matrices(Books(spark, source).queue())


def backlog_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return queued transactions with their account subtype, numbered in review order."""
    books = Books(spark, source)
    detail_df = backlog.build_backlog_detail(
        backlog.prepare_backlog_rows(books.queue(), books.read(ACCOUNTS))
    )
    return detail_df.select(
        HOUSEHOLD, "queue_no", "pos", "account_subtype", *LEDGER_FIELDS
    )


def backlog_aging(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each account's unreviewed transactions by age bucket."""
    return backlog.backlog_aging(Books(spark, source).queue(), AS_OF)


def wide_pivot_export(spark: SparkSession, source: Source) -> DataFrame:
    """Export the backlog count matrices and the recurring monthly trend as zero-filled pivot tables."""
    return reports.export_wide_pivots(Books(spark, source)).rows


def monthly_cash_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly income, spending and running net per household."""
    books = Books(spark, source)
    return totals.monthly_cash_flow(books.ledger(), books.read(CATEGORIES))


def net_worth_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Compute assets, debts and net worth per household and account type."""
    return totals.net_worth_by_type(Books(spark, source).read(ACCOUNTS))


def account_balance_history(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct each account's month-end balances from its current balance and the transactions in full pulls."""
    books = Books(spark, source)
    return balances.build_balance_history(
        parse_pages(books.read(PAGES), FULL), books.read(ACCOUNTS)
    )
