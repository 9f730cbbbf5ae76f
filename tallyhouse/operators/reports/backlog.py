"""Volume and aging reports for the backlog of unreviewed transactions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money_sum
from tallyhouse.operators.cleaning import with_amount_or_zero, with_labels, with_types
from tallyhouse.operators.dimensions import attach_account_subtype
from tallyhouse.operators.keyed import look_up
from tallyhouse.operators.merges import prune_queue
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.operators.reports.sheets import (
    ACTIVITY_MEASURES,
    sum_layouts,
    sum_sheets,
    with_activity_measures,
)
from tallyhouse.runtime.sizing import share
from tallyhouse.schema import HOUSEHOLD

MATRICES = {
    "merchant_account": ("merchant", "account"),
    "account_merchant": ("account", "merchant"),
    "account_category": ("account", "category"),
}
BACKLOG_SHEETS = {
    "merchant": ("merchant",),
    "account": ("account",),
    "category": ("category",),
    "subtype_account_merchant": ("account_subtype", "account", "merchant"),
    **MATRICES,
}

# Inclusive upper bound of each age band, in days.
AGE_BANDS = {"future": -1, "0-30": 30, "31-90": 90, "91-365": 365}


def prepare_backlog_rows(queue: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cast and label every queued row, and add its account subtype."""
    typed_df = with_types(
        queue,
        ("txn_id", "txn_date", "raw_name", "tags", "notes", "hidden", "needs_review"),
    )
    return attach_account_subtype(with_labels(with_amount_or_zero(typed_df)), accounts)


def build_backlog_summary(backlog: DataFrame) -> DataFrame:
    """Aggregate counts and totals for the seven backlog sheets, each ranked by transaction count descending."""
    sheets_df = sum_sheets(
        with_activity_measures(backlog, count_only_identified=True),
        BACKLOG_SHEETS,
        ACTIVITY_MEASURES,
    )
    keys = ["key1", "key2", "key3"]
    order = ["is_total", F.desc("txn_count"), F.desc("gross_amount"), *keys]
    numbered_df = with_row_number(sheets_df, [HOUSEHOLD, "sheet"], order)
    return numbered_df.select(
        HOUSEHOLD, "sheet", *keys, "is_total", "pos", *ACTIVITY_MEASURES
    )


def build_count_matrices(queue: DataFrame) -> DataFrame:
    """Build count crosstabs in long format. An empty key marks a marginal total; pairs that never occur are omitted."""
    grouping_sets = [
        (matrix, keys)
        for matrix, (row_key, col_key) in MATRICES.items()
        for keys in ((row_key, col_key), (row_key, None), (None, col_key), (None, None))
    ]
    measures_df = with_activity_measures(
        with_labels(with_amount_or_zero(queue)), count_only_identified=True
    )
    counts_df = sum_layouts(measures_df, grouping_sets, ["txn_count"])
    cells_df = share(
        counts_df.selectExpr(
            HOUSEHOLD,
            "sheet as matrix",
            "key1 as row_key",
            "key2 as col_key",
            "txn_count",
        )
    )
    order = [F.col("row_key") == "", F.desc("txn_count"), "row_key"]
    row_totals_df = with_row_number(
        cells_df.filter("col_key = ''"), [HOUSEHOLD, "matrix"], order, "row_pos"
    )
    return look_up(
        cells_df,
        row_totals_df.drop("col_key", "txn_count"),
        [HOUSEHOLD, "matrix", "row_key"],
    )


def build_backlog_detail(backlog: DataFrame) -> DataFrame:
    """Number each household's queued rows by account, merchant and date, with null dates last."""
    return with_row_number(
        backlog,
        [HOUSEHOLD],
        ["account", "merchant", F.asc_nulls_last("txn_date"), "queue_no"],
    )


def with_household_total(detail: DataFrame) -> DataFrame:
    """Append a total amount row after each household's numbered detail rows."""
    totals_df = detail.groupBy(HOUSEHOLD).agg(
        F.expr("max(pos) + 1 as pos"), money_sum("amount").alias("amount")
    )
    return detail.withColumn("is_total", F.lit(False)).unionByName(
        totals_df.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )


def backlog_aging(queue: DataFrame, as_of: date) -> DataFrame:
    """Aggregate each account's open rows by age band, with ages measured at the ``as_of`` date."""
    open_df = with_labels(
        with_amount_or_zero(with_types(prune_queue(queue), ["txn_date"]))
    )
    when_clauses = " ".join(
        f"when age <= {max_age} then '{band}'" for band, max_age in AGE_BANDS.items()
    )
    aging_df = (
        open_df.withColumn("age", F.datediff(F.lit(as_of), "txn_date"))
        .withColumn(
            "age_band",
            F.expr(
                f"case when age is null then 'undated' {when_clauses} else 'older' end"
            ),
        )
        .groupBy(HOUSEHOLD, "account", "age_band")
        .agg(
            F.count("*").alias("row_count"),
            money_sum(F.abs("amount")).alias("gross_amount"),
            F.min("txn_date").alias("oldest_date"),
        )
    )
    account_row_count = F.sum("row_count").over(
        Window.partitionBy(HOUSEHOLD, "account")
    )
    return aging_df.withColumn("account_share", F.col("row_count") / account_row_count)
