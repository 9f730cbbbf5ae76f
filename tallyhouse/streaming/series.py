"""Track each household's repeat merchants from a stream of ledger rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.numbers import money_sum, month_index
from tallyhouse.jobs.outputs import Outputs
from tallyhouse.operators.cleaning import (
    expenses,
    drop_hidden_rows,
    filter_named_merchants,
)
from tallyhouse.schema import HOUSEHOLD
from tallyhouse.sources.books import LEDGER, Books
from tallyhouse.streaming.runner import (
    StreamOptions,
    read_landing_stream,
    start_batches,
)

REPEAT_MERCHANTS = "repeat_merchants"

_SERIES_KEY = (HOUSEHOLD, "merchant")


def repeat_merchants(ledger_df: DataFrame, min_months: int = 3) -> DataFrame:
    """Return merchants paid in at least ``min_months`` months, with the latest amount and next expected charge date.

    Accepts a batch or streaming DataFrame. Every aggregate can be merged in any order, so the state per series is a
    few scalars and a set of months, regardless of its row count.
    """
    series_df = (
        filter_named_merchants(expenses(drop_hidden_rows(ledger_df)))
        .groupBy(*_SERIES_KEY)
        .agg(
            F.count("*").alias("txn_count"),
            F.size(F.collect_set(month_index("txn_date"))).alias("months_seen"),
            money_sum("flow").alias("total_spend"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            F.max_by("flow", F.struct("txn_date", "row_no")).alias("last_amount"),
        )
    )
    mean_gap_days = (
        "int(ceil(try_divide(datediff(last_date, first_date), txn_count - 1)))"
    )
    next_expected = F.expr(f"date_add(last_date, {mean_gap_days})")
    return series_df.filter(f"months_seen >= {min_months}").withColumn(
        "next_expected", next_expected
    )


def _publish_repeat_merchants(out: Outputs, changed: DataFrame) -> None:
    out.patch(REPEAT_MERCHANTS, changed)


def start_series_tracking(
    books: Books, *, landing: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start a stream that upserts the repeat merchants updated by each micro-batch of ledger rows.

    landing: directory whose ledger_rows subdirectory receives the rows, in any order
    """
    updates_df = repeat_merchants(read_landing_stream(books, landing, LEDGER, options))
    keys = {REPEAT_MERCHANTS: _SERIES_KEY}
    return start_batches(
        books,
        "series",
        updates_df,
        _publish_repeat_merchants,
        options,
        keys=keys,
        output_mode="update",
    )


def read_repeat_merchants(books: Books) -> DataFrame:
    """Return the latest published aggregates for each household and merchant."""
    return books.stored(REPEAT_MERCHANTS, keys=_SERIES_KEY).read()
