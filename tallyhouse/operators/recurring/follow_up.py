"""Year-over-year outcomes and realised savings for ranked recurring charges."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import parse_date
from tallyhouse.functions.numbers import money_sum, null_as_zero
from tallyhouse.operators.keyed import look_up
from tallyhouse.operators.recurring.analysis import RecurringSpend
from tallyhouse.schema import HOUSEHOLD, MONEY_SUM_TYPE

OUTCOMES = {
    "new": "pos_then is null",
    "stopped": "spent_since = 0",
    "lower": "saved > 0",
    "higher": "saved < 0",
    "same": "true",
}

_REVIEW_DATE_SQL = "add_months(anchor_date, -12)"


def realised_savings(current: RecurringSpend) -> DataFrame:
    """Compare the current candidates with those ranked as of twelve months before each household's anchor date.

    Returns every series in either ranking. ``saved`` is the prior annual estimate minus the actual ``spent_since``.
    """
    key = current.options.series_key
    review_dates_df = current.anchors.selectExpr(
        HOUSEHOLD, f"{_REVIEW_DATE_SQL} as review_date"
    )
    ledger_df = look_up(current.ledger, review_dates_df, [HOUSEHOLD], "inner")
    prior = replace(
        current,
        ledger=ledger_df.filter(parse_date("txn_date") <= F.col("review_date")),
        known_anchors=None,
    )

    prior_cols = [
        "pos as pos_then",
        "status as status_then",
        "estimated_annual as annual_then",
    ]
    prior_df = prior.candidates.selectExpr(*key, *prior_cols)
    current_df = current.candidates.selectExpr(*key, "pos as pos_now")
    spend_df = (
        current.expenses.filter(f"txn_date > {_REVIEW_DATE_SQL}")
        .groupBy(*key)
        .agg(money_sum("flow").alias("spent"))
    )
    comparison_df = look_up(
        prior_df.join(current_df, key, "full").join(spend_df, key, "left"),
        review_dates_df,
        [HOUSEHOLD],
    )
    when_clauses = " ".join(
        f"when {condition} then '{name}'" for name, condition in OUTCOMES.items()
    )
    return comparison_df.select(
        *key,
        "review_date",
        *prior_df.columns[len(key) :],
        "pos_now",
        null_as_zero("spent").cast(MONEY_SUM_TYPE).alias("spent_since"),
        F.expr(f"double(cast(annual_then as {MONEY_SUM_TYPE}) - spent_since) as saved"),
        F.expr(f"case {when_clauses} end as outcome"),
    )
