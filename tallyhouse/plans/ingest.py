"""Ingestion queries for pulled pages, lookup records and uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.user_columns import USER_COLUMNS
from tallyhouse.jobs import exports, intake, upkeep
from tallyhouse.jobs.round_trip import run_file_cycle
from tallyhouse.operators.cleaning import with_types
from tallyhouse.schema import LEDGER_FIELDS, EDITABLE_FIELDS, HOUSEHOLD
from tallyhouse.sources import uploads
from tallyhouse.sources.books import UPLOADS, Books, Source


def export_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each result of the full pulls as a flattened, typed row."""
    return exports.export_transactions(Books(spark, source)).rows


def backup_pulled_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Back up the results of the full pulls as nested JSON and return every value read back from the backup."""
    return exports.back_up_transactions(Books(spark, source)).rows


def refresh_unreviewed(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the unreviewed pulls and return the ledger with each row marked kept, updated or appended."""
    return exports.refresh_unreviewed(Books(spark, source)).rows


def refreshed_review_queue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the review queue with each household's rows replaced by its latest unreviewed pull, if it has one."""
    books = Books(spark, source)
    exports.refresh_unreviewed(books)
    return with_types(books.queue().select(HOUSEHOLD, *LEDGER_FIELDS))


def export_name_id_maps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the name-to-id mappings for categories and tags."""
    return exports.export_name_id_maps(Books(spark, source)).rows


def export_category_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category record with its group."""
    return exports.export_category_groups(Books(spark, source)).rows


def export_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return the flattened account records with missing type details filled in."""
    return exports.export_account_groups(Books(spark, source)).rows


def import_ledger_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return the records of all valid uploaded ledger files, with ledger fields as raw strings."""
    return upkeep.import_ledger_files(Books(spark, source)).rows.drop(USER_COLUMNS)


def upload_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the encoding, size and header problems of each uploaded ledger file."""
    return uploads.audit_ledger_files(
        uploads.parse_ledger_files(Books(spark, source).read(UPLOADS))
    )


def import_edit_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return the typed edits from all valid uploaded edit files, listing the fields present in each edit."""
    edits_df = upkeep.import_edit_files(Books(spark, source)).rows
    return with_types(edits_df, ("txn_id", *EDITABLE_FIELDS)).withColumn(
        "present", F.array_join("present", ",")
    )


def import_older_edit_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return the records of all uploaded CSV files as legacy edits, plus the files missing an id or review column."""
    edits_df = intake.import_older_edit_files(Books(spark, source)).rows
    return edits_df.withColumn("present", F.array_join("present", ","))


def reload_household_ledgers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger with each household's rows overwritten by its uploaded ledger files, if it has any."""
    return upkeep.reload_ledgers(Books(spark, source)).rows


def carry_user_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per uploaded record and user column after refreshing, applying accepted edits and exporting.

    A record with no user columns yields a single row with ``column_no`` 0.
    """
    output_fields = ("txn_id", "merchant", "amount", "category", "needs_review")
    exploded_df = with_types(
        run_file_cycle(Books(spark, source)).rows, output_fields
    ).select("*", F.inline_outer(USER_COLUMNS))
    key_exprs = [
        "file_id",
        "record_no",
        "coalesce(column_no, 0) as column_no",
        HOUSEHOLD,
    ]
    user_column_exprs = ["nullif(header, '') as header", "value as user_value"]
    return exploded_df.selectExpr(
        *key_exprs, *user_column_exprs, "refreshed", "edit_no", *output_fields
    )


def restore_lost_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger rows with a blank or corrupted id, along with the id recovered from the pulls."""
    return upkeep.restore_lost_ids(Books(spark, source)).rows


def typed_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cleaned, typed ledger with each row's category group and the names of its invalid fields."""
    cleaned_df = upkeep.clean_ledger(Books(spark, source)).rows
    return cleaned_df.select(
        "row_no", HOUSEHOLD, *LEDGER_FIELDS, "group_name", "txn_year", "invalid_fields"
    )


def ledger_csv_round_trip(spark: SparkSession, source: Source) -> DataFrame:
    """Export the ledger to CSV and return the rows read back from the export."""
    return upkeep.export_ledger_csv(Books(spark, source)).rows.drop(USER_COLUMNS)


def compact_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the ledger, returning each transaction's latest row with its copy count and a conflict flag."""
    return upkeep.compact_ledger(Books(spark, source)).rows.select(
        "row_no", HOUSEHOLD, "copies", "conflicting", *LEDGER_FIELDS
    )
