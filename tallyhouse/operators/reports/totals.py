"""Summary metrics per household: yearly group totals, monthly cash flow and net worth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cells import is_true
from tallyhouse.functions.numbers import money_sum, month_label, month_index
from tallyhouse.functions.text import trim_to_null, label
from tallyhouse.operators.cleaning import drop_hidden_rows, filter_valid_rows
from tallyhouse.operators.dimensions import attach_group, only_grouped
from tallyhouse.operators.keyed import first_per_key
from tallyhouse.operators.reports.sheets import sum_sheets
from tallyhouse.schema import HOUSEHOLD, MONEY_SUM_TYPE, TRANSFER_GROUP

GROUP_YEAR_KEY = (HOUSEHOLD, "txn_year", "group_name")


def get_dated_amounts(ledger: DataFrame) -> DataFrame:
    """Return the rows with a valid date and amount, with both parsed and ``txn_year`` added."""
    return filter_valid_rows(ledger, "txn_date", "amount").withColumn(
        "txn_year", F.year("txn_date")
    )


def group_net_by_year(
    ledger: DataFrame,
    categories: DataFrame,
    as_of_year: int | None = None,
    *,
    include_unmapped: bool = False,
) -> DataFrame:
    """Compute net amount per household, year and group, numbered with ``as_of_year`` first, then by descending year."""
    rows = (attach_group if include_unmapped else only_grouped)(
        get_dated_amounts(ledger), categories
    )
    totals = rows.groupBy(*GROUP_YEAR_KEY).agg(money_sum("amount").alias("net_amount"))
    # A household has at most one row per year and group here, so a plain window is safe from skew.
    sort_keys = [
        ~F.equal_null("txn_year", F.lit(as_of_year)),
        F.desc("txn_year"),
        F.lower("group_name"),
        "group_name",
    ]
    return totals.withColumn(
        "pos",
        F.row_number()
        .over(Window.partitionBy(HOUSEHOLD).orderBy(*sort_keys))
        .cast("bigint"),
    )


def summarize_review_status(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the transaction count, net amount and open review count per household, year and group."""
    return (
        attach_group(get_dated_amounts(ledger), categories)
        .groupBy(*GROUP_YEAR_KEY)
        .agg(
            F.count("*").alias("txn_count"),
            money_sum("amount").alias("net_amount"),
            F.count_if(is_true("needs_review")).alias("open_reviews"),
        )
    )


def monthly_cash_flow(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute monthly income, spending, running net and rolling 12-month spending, excluding hidden rows and transfers."""
    rows = attach_group(get_dated_amounts(drop_hidden_rows(ledger)), categories).filter(
        F.col("group_name") != TRANSFER_GROUP
    )
    monthly_totals = rows.groupBy(
        HOUSEHOLD, F.trunc("txn_date", "month").alias("month")
    ).agg(
        money_sum("amount", F.expr("amount > 0")).alias("income"),
        money_sum(F.abs("amount"), F.expr("amount < 0")).alias("spending"),
        money_sum("amount").alias("net_amount"),
    )
    # Each window partition has one row per month, regardless of the household's transaction count.
    month_window = Window.partitionBy(HOUSEHOLD).orderBy("month_no")
    return monthly_totals.withColumn("month_no", month_index("month")).select(
        HOUSEHOLD,
        month_label("month").alias("txn_month"),
        "income",
        "spending",
        "net_amount",
        F.sum("net_amount").over(month_window).alias("running_net"),
        F.sum("spending").over(month_window.rangeBetween(-11, 0)).alias("spending_12m"),
    )


def net_worth_by_type(accounts: DataFrame) -> DataFrame:
    """Compute assets, debts and net worth by account type. Accounts are deduplicated by id, keeping the first record."""
    records = accounts.select(
        HOUSEHOLD,
        "record_no",
        trim_to_null("account_id").alias("account_id"),
        label("account_type.name").alias("type_key"),
        F.expr(
            "include_in_net_worth is not false and include_balance_in_net_worth is not false as included"
        ),
        F.expr("greatest(current_balance, 0) as assets"),
        F.expr("greatest(-current_balance, 0) as debts"),
    ).withColumn("unidentified", F.expr("if(account_id is null, record_no, null)"))
    included = first_per_key(
        records, [HOUSEHOLD, "account_id", "unidentified"], "record_no"
    ).filter("included")
    measures = ["account_count", "assets", "debts"]
    return sum_sheets(
        included.withColumn("account_count", F.lit(1)), {"type": ["type_key"]}, measures
    ).selectExpr(
        HOUSEHOLD,
        "key1 as type_key",
        "is_total",
        *measures,
        f"cast(assets - debts as {MONEY_SUM_TYPE}) as net_worth",
    )
