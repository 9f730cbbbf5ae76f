"""Projected due dates for active recurring charges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.literals import collection_literal
from tallyhouse.operators.cleaning import evaluate_once
from tallyhouse.operators.keyed import look_up
from tallyhouse.operators.recurring.options import RecurringOptions
from tallyhouse.operators.recurring.scoring import CADENCE_BANDS
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import HOUSEHOLD

# Cadences more frequent than monthly use an interval in days; the rest use calendar months.
_CADENCE_INTERVALS = {
    cadence: (
        {"days": days, "months": 0}
        if payments > 12
        else {"days": 0, "months": 12 // payments}
    )
    for cadence, (days, _, payments) in CADENCE_BANDS.items()
}


def bill_calendar(
    series: DataFrame, options: RecurringOptions, months_ahead: int = 12
) -> DataFrame:
    """Return one row per due date after the household's anchor date for each active charge with a standard cadence.

    Every due date is offset from the last payment, so a bill due on the 31st returns to the 31st after a short month.
    ``needed_by_then`` is the running total of the household's bills up to and including that date.
    """
    interval = F.try_element_at(
        collection_literal(
            _CADENCE_INTERVALS, "map<string,struct<days:int,months:int>>"
        ),
        "cadence",
    )
    active_df = evaluate_once(
        series, step=F.when(F.col("status") == "Active", interval)
    ).filter("step is not null")
    occurrences = F.expr(
        f"sequence(1, int((idle_days + {31 * months_ahead}) div (step.days + 28 * step.months)) + 1)"
    )
    due_df = materialize(
        active_df.withColumn("turn", F.explode(occurrences))
        .withColumn(
            "due_date",
            F.expr(
                "date_add(add_months(last_date, turn * step.months), turn * step.days)"
            ),
        )
        .filter(
            f"due_date > anchor_date and due_date <= add_months(anchor_date, {months_ahead})"
        )
        .selectExpr(
            *options.series_key,
            "due_date",
            "cadence",
            "typical_amount as expected_amount",
        )
    )
    # Medians are multiples of half a cent, so decimal sums are exact in any order. The window has one row per day.
    daily_df = due_df.groupBy(HOUSEHOLD, "due_date").agg(
        F.expr("sum(cast(expected_amount as decimal(20,3))) as amount")
    )
    running_total = (
        F.sum("amount")
        .over(Window.partitionBy(HOUSEHOLD).orderBy("due_date"))
        .cast("double")
    )
    return look_up(
        due_df,
        daily_df.select(HOUSEHOLD, "due_date", running_total.alias("needed_by_then")),
        [HOUSEHOLD, "due_date"],
    )
