"""Month-end balances, reconstructed backwards from each account's current balance and ingested transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum, month_label
from tallyhouse.functions.text import trim_to_null, label
from tallyhouse.operators.cleaning import filter_valid_rows
from tallyhouse.operators.keyed import (
    first_per_key,
    filter_rows_with_id,
    last_per_key,
    look_up,
)
from tallyhouse.operators.ordered import with_group_totals
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import (
    HOUSEHOLD,
    MONEY_SUM_TYPE,
    TRANSACTION_KEYS,
    UNMAPPED_ACCOUNT,
)
from tallyhouse.sources.pages import ARRIVAL_ORDER, explode_results, flatten_results

_ACCOUNT_KEY = [HOUSEHOLD, "account_id"]


def _aggregate_monthly_flows(parsed_pages: DataFrame) -> DataFrame:
    transactions_df = filter_rows_with_id(
        flatten_results(explode_results(parsed_pages))
    ).select(
        *TRANSACTION_KEYS,
        *ARRIVAL_ORDER,
        "txn_date",
        "amount",
        trim_to_null("result.account.id").alias("account_id"),
    )
    latest_df = last_per_key(transactions_df, TRANSACTION_KEYS, *ARRIVAL_ORDER)
    valid_df = filter_valid_rows(
        latest_df.dropna(subset="account_id"), "txn_date", "amount"
    )
    return valid_df.groupBy(
        *_ACCOUNT_KEY, F.trunc("txn_date", "month").alias("month")
    ).agg(
        F.count("*").alias("txn_count"),
        money_sum("amount", F.expr("amount > 0")).alias("inflow"),
        money_sum(-F.col("amount"), F.expr("amount < 0")).alias("outflow"),
    )


def build_balance_history(parsed_pages: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's monthly flows and closing balance, from its first active month to its household's last.

    Accounts are joined by ID. The closing balance is null if the account is unmatched or has no current balance.
    """
    flows_df = materialize(_aggregate_monthly_flows(parsed_pages))
    date_ranges_df = flows_df.groupBy(*_ACCOUNT_KEY).agg(
        F.min("month").alias("opened"), F.max("month").alias("last_used")
    )
    date_ranges_df = with_group_totals(
        date_ranges_df, [HOUSEHOLD], latest=F.max("last_used")
    )
    accounts_df = accounts.select(
        HOUSEHOLD,
        "record_no",
        trim_to_null("account_id").alias("account_id"),
        "current_balance",
        "subtype",
    ).dropna(subset="account_id")
    enriched_df = look_up(
        date_ranges_df,
        first_per_key(accounts_df, _ACCOUNT_KEY, "record_no"),
        _ACCOUNT_KEY,
    )

    months = F.expr(
        "transform(sequence(0, int(months_between(latest, opened))), step -> add_months(opened, step))"
    )
    monthly_df = enriched_df.withColumn("month", F.explode(months)).join(
        flows_df, [*_ACCOUNT_KEY, "month"], "left"
    )
    # Each window partition has one row per month, regardless of the account's transaction count.
    later_months_window = (
        Window.partitionBy(*_ACCOUNT_KEY)
        .orderBy(F.desc("month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_net_flow = F.coalesce(
        F.sum(F.col("inflow") - F.col("outflow")).over(later_months_window), F.lit(0)
    )
    return monthly_df.select(
        *_ACCOUNT_KEY,
        month_label("month").alias("txn_month"),
        F.when(F.isnull("record_no"), UNMAPPED_ACCOUNT)
        .otherwise(label("subtype.display"))
        .alias("account_subtype"),
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("txn_count", "inflow", "outflow")
        ],
        (F.col("current_balance") - later_net_flow)
        .cast(MONEY_SUM_TYPE)
        .alias("closing_balance"),
    )
