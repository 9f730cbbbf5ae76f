"""Query plans that select transactions for review."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import review
from tallyhouse.operators.review import ReviewFilter, count_filter_hits
from tallyhouse.schema import LEDGER_FIELDS, HOUSEHOLD
from tallyhouse.sources.books import CATEGORIES, Books, Source


def review_batch_from_queue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the queued transactions that contain any merchant, account, category or group term."""
    return review.build_review_batch(Books(spark, source)).rows.select(
        HOUSEHOLD, "queue_no", "pos", *LEDGER_FIELDS
    )


def review_batch_from_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger transactions whose category exactly matches a category term."""
    result = review.build_review_batch(
        Books(spark, source), scan="ledger", filter_type=["categories"], exact=True
    )
    return result.rows.select(HOUSEHOLD, "row_no", "pos", *LEDGER_FIELDS)


def review_batch_append(spark: SparkSession, source: Source) -> DataFrame:
    """Write a batch of account term matches, append group term matches, and return it. Appends are idempotent."""
    books = Books(spark, source)
    for term_list, write_mode in (
        ("accounts", "overwrite"),
        ("groups", "append"),
        ("groups", "append"),
    ):
        review.build_review_batch(
            books, scan="ledger", filter_type=[term_list], write_mode=write_mode
        )
    return review.read_batch(books).selectExpr(
        HOUSEHOLD, "source_no as row_no", "run_no", "pos", *LEDGER_FIELDS
    )


def review_batch_from_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return every requested id in request order, with its matching ledger row if there is one."""
    requested_df = review.copy_requested_rows(Books(spark, source)).rows
    return requested_df.select(
        HOUSEHOLD, "requested_id", "pos", "found", "row_no", *LEDGER_FIELDS
    )


def search_all_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger rows that contain a search pattern in any field."""
    return review.search_ledger(Books(spark, source)).rows.select(
        HOUSEHOLD, "row_no", "matched_patterns", *LEDGER_FIELDS
    )


def review_filter_dry_run(spark: SparkSession, source: Source) -> DataFrame:
    """Count the queued rows that each term list would select, per household."""
    books = Books(spark, source)
    review_filter = ReviewFilter(review.load_term_lists(books))
    return count_filter_hits(
        books.queue(), "queue_no", review_filter, books.read(CATEGORIES)
    )


def review_term_cover(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 20 merchant terms that cover the most queued transactions."""
    return review.propose_merchant_terms(Books(spark, source)).rows
