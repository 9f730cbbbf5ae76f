"""Query plans that replay full tables through each stream, with restarts in between, and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import with_types
from tallyhouse.schema import LEDGER_FIELDS, DETAIL_FIELDS, HOUSEHOLD, TXN_KEY
from tallyhouse.sources.books import ACKS, EDITS, LEDGER, PAGES, Books, Source
from tallyhouse.sources.pages import ARRIVAL_ORDER
from tallyhouse.streaming import delivery, edits, pulls, series
from tallyhouse.streaming.replay import replay_tables

_PAGES_IN_ORDER = {PAGES: "page_id"}


def export_transactions_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the full pulls and return the resulting ledger and queue rows."""
    books = Books(spark, source)
    replay_tables(books, pulls.start_export, _PAGES_IN_ORDER)
    exported_df = pulls.read_export(books).filter("sink <> 'quarantine'")
    return with_types(
        exported_df.select("sink", HOUSEHOLD, *ARRIVAL_ORDER, *LEDGER_FIELDS)
    )


def refresh_unreviewed_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Stream the unreviewed pages into the stored ledger and return it. Inserted rows have a null ``row_no``."""
    books = Books(spark, source)
    max_original_row_no = books.ledger(optional=True).agg(F.max("row_no")).scalar()
    replay_tables(
        books, partial(pulls.start_refresh, keyed_state=True), _PAGES_IN_ORDER
    )
    row_no = F.when(F.col("row_no") <= max_original_row_no, F.col("row_no")).alias(
        "row_no"
    )
    return with_types(
        books.ledger().select(HOUSEHOLD, row_no, "page_id", *LEDGER_FIELDS)
    )


def stream_group_net(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly totals per group, using the latest pulled version of each transaction."""
    books = Books(spark, source)
    replay_tables(books, pulls.start_group_net, _PAGES_IN_ORDER)
    return pulls.read_group_net(books)


def stream_review_batch(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first occurrence of each pulled, unreviewed transaction that matches a merchant term."""
    books = Books(spark, source)
    replay_tables(books, pulls.start_staging, _PAGES_IN_ORDER)
    return pulls.read_staged(books).selectExpr(
        HOUSEHOLD, "page_id", "term", f"{TXN_KEY} as txn_id", *DETAIL_FIELDS
    )


def stream_apply_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the edit batches in order and return the stored ledger."""
    books = Books(spark, source)
    replay_tables(books, edits.start_editing, {EDITS: "batch_id"})
    return books.ledger().selectExpr(
        "row_no",
        HOUSEHOLD,
        "coalesce(edits_applied, 0) as edits_applied",
        *LEDGER_FIELDS,
    )


def stream_edit_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Return each edit's delivery outcome: whether the service confirmed it within an hour."""
    books = Books(spark, source)
    replay_tables(
        books, delivery.start_delivery_matching, {EDITS: "edit_no", ACKS: "ack_id"}
    )
    return delivery.settle_deliveries(books).rows


def stream_series_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return each household's recurring merchants, with the latest amount and the next expected charge date."""
    books = Books(spark, source)
    replay_tables(books, series.start_series_tracking, {LEDGER: "row_no"})
    return series.read_repeat_merchants(books)
