"""Helpers for monetary sums, rounding and month arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.literals import ColumnOrName, as_column
from tallyhouse.schema import MONEY_SUM_TYPE


def null_as_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact sum of the amounts, optionally filtered by ``where``, or 0 if there are none."""
    filtered_amount = amount if where is None else F.when(where, as_column(amount))
    return null_as_zero(F.sum(filtered_amount)).cast(MONEY_SUM_TYPE)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, to avoid floating-point representation error in medians and ratios."""
    return (as_column(amount) * 100).cast("bigint")


def round_score(value: ColumnOrName, places: int) -> Column:
    """Round half-even, after first rounding to six decimal places to remove floating-point noise."""
    return F.bround(F.round(value, 6), places)


def month_label(date: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date, "yyyy-MM")


def month_index(date: ColumnOrName) -> Column:
    """Return an integer index that increases by one each calendar month."""
    return F.year(date) * 12 + F.month(date)
