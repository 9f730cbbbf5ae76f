"""Partition pruning for the cleaned ledger, based on each household's report period.

Periods end on a household's latest transaction, so across many households every calendar year overlaps some period, and
partitioning by year alone would prune nothing. Each year is therefore subpartitioned by ``years_back``, its age relative
to the household's latest activity. A long-inactive household or a mistyped year then only adds its own subpartitions to a scan.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cells import parse_amount, parse_date
from tallyhouse.operators.cleaning import evaluate_once
from tallyhouse.operators.keyed import look_up
from tallyhouse.schema import HOUSEHOLD

PARTITION_COLUMNS = ["txn_year", "years_back"]

# Cap on years_back: older years share this partition value. Typical report periods do not go back this far.
MAX_YEARS_BACK = 4


def summarize_household_years(ledger: DataFrame) -> DataFrame:
    """Return ``rows``, ``last_date``, ``anchor_date`` (last date with a non-zero amount) and ``years_back`` per household and year."""
    parsed = evaluate_once(
        ledger.select(HOUSEHOLD, "txn_date", "amount"), txn_date=parse_date("txn_date")
    )
    year_stats = parsed.groupBy(HOUSEHOLD, F.year("txn_date").alias("txn_year")).agg(
        F.count("*").alias("rows"),
        F.max("txn_date").alias("last_date"),
        F.max(F.when(parse_amount("amount") != 0, F.col("txn_date"))).alias(
            "anchor_date"
        ),
    )
    # Years have four digits, which bounds the size of each household's window partition.
    as_of_date = F.coalesce(
        *[
            F.max(date_col).over(Window.partitionBy(HOUSEHOLD))
            for date_col in ("anchor_date", "last_date")
        ]
    )
    years_back = F.least(
        F.greatest(F.year(as_of_date) - F.col("txn_year"), F.lit(0)),
        F.lit(MAX_YEARS_BACK),
    )
    return year_stats.withColumn(
        "years_back", F.when(F.isnotnull("txn_year"), years_back)
    )


def with_years_back(typed_rows: DataFrame, year_stats: DataFrame) -> DataFrame:
    """Add the ``years_back`` partition column to cleaned rows."""
    return look_up(
        typed_rows,
        year_stats.select(HOUSEHOLD, *PARTITION_COLUMNS),
        [HOUSEHOLD, "txn_year"],
    )


class CleanedLedger(NamedTuple):
    """Accepted rows partitioned by ``PARTITION_COLUMNS``, quarantined rows, and their :func:`summarize_household_years` output."""

    accepted: DataFrame
    salvaged: DataFrame
    years: DataFrame

    def rows(self, periods: DataFrame | None = None) -> DataFrame:
        """Return all rows or, given ``periods``, a superset of those from each household's ``start_date`` to ``end_date``.

        Spark uses dynamic partition pruning to skip the partitions that no period needs.
        """
        accepted = self.accepted
        if periods is not None:
            year_periods = self.years.filter("years_back >= 0").join(periods, HOUSEHOLD)
            required_partitions = year_periods.filter(
                "last_date >= start_date and txn_year <= year(end_date)"
            ).select(*PARTITION_COLUMNS)
            # Safe to broadcast: there are at most five partitions for each four-digit year.
            accepted = accepted.join(
                F.broadcast(required_partitions.distinct()),
                PARTITION_COLUMNS,
                "left_semi",
            )
        return self.salvaged.unionByName(
            accepted.drop("years_back").withColumn("invalid_fields", F.lit(""))
        )

    def last_dates(self) -> DataFrame:
        """Return each household's ``rows_read``, ``last_date`` and ``anchor_date`` without scanning any transactions."""
        max_dates = [
            F.max(date_col).alias(date_col) for date_col in ("last_date", "anchor_date")
        ]
        return self.years.groupBy(HOUSEHOLD).agg(
            F.sum("rows").alias("rows_read"), *max_dates
        )
