"""Match bank statement texts against the merchant names used across all households."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import trim_to_null, is_not_blank
from tallyhouse.operators.term_join import with_matched_terms
from tallyhouse.schema import HOUSEHOLD

VERDICTS = ("unmatched", "fill", "agrees", "differs")

# Shorter names would match as substrings of nearly every text.
MIN_NAME_LENGTH = 3


def get_merchant_names(ledger: DataFrame) -> DataFrame:
    """Return each lowercased merchant name as ``term`` with its most frequent ``spelling``, breaking ties by sort order."""
    spelling_counts = ledger.groupBy(trim_to_null("merchant").alias("spelling")).count()
    most_frequent = F.min(F.struct(-F.col("count"), "spelling"))["spelling"].alias(
        "spelling"
    )
    names = spelling_counts.groupBy(F.lower("spelling").alias("term")).agg(
        most_frequent
    )
    return names.filter(F.length("term") >= MIN_NAME_LENGTH)


def match_merchants(ledger: DataFrame, names: DataFrame) -> DataFrame:
    """Return each row that has a statement text, with its number of matching names, longest match and ``verdict``.

    The verdict is ``unmatched`` if no name matches, ``fill`` if the row has no merchant, ``agrees`` if its current
    merchant is among the matches, and ``differs`` otherwise.
    """
    rows = ledger.filter(is_not_blank("raw_name")).select(
        "row_no", HOUSEHOLD, "txn_id", "merchant", "raw_name"
    )
    text = F.lower("raw_name")
    merchant = F.lower(trim_to_null("merchant"))
    longest_match = F.min(F.struct(-F.length("term"), "term", "spelling"))
    conditions = (
        F.isnull("best"),
        F.isnull(merchant),
        (F.length(merchant) >= MIN_NAME_LENGTH) & text.contains(merchant),
        F.lit(True),
    )
    return with_matched_terms(
        rows, text, names, matches=F.count("*"), best=longest_match
    ).select(
        *rows.columns,
        F.coalesce("matches", F.lit(0)).alias("match_count"),
        F.col("best.term").alias("best_name"),
        F.col("best.spelling").alias("proposed_merchant"),
        F.coalesce(*map(F.when, conditions, VERDICTS)).alias("verdict"),
    )
