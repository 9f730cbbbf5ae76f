"""Ledger maintenance jobs: file import, cleaning, compaction, export for editing, and version history."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import SetupError
from tallyhouse.functions.text import trim_whitespace
from tallyhouse.functions.user_columns import USER_COLUMNS, get_user_cell
from tallyhouse.jobs.loading import require_household_ids
from tallyhouse.jobs.outputs import JobResult, Outputs, count_by_value
from tallyhouse.operators import audits, cleaning, merges, periods, reconciliation
from tallyhouse.operators.dimensions import attach_group
from tallyhouse.operators.keyed import look_up, without_index
from tallyhouse.operators.ordered import append_numbered, with_row_number
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import (
    LEDGER_FIELDS,
    REQUIRED_FIELDS,
    HOUSEHOLD,
    METADATA_PREFIX,
    OPTIONAL_COLUMNS,
)
from tallyhouse.sources import files, uploads
from tallyhouse.sources.books import (
    CATEGORIES,
    LEDGER,
    PAGES,
    SUPERSEDED,
    UPLOADS,
    Books,
)
from tallyhouse.sources.formats import (
    is_partitioned_by_layout,
    read_ledger_export,
    with_headers,
)
from tallyhouse.sources.pages import parse_pages
from tallyhouse.sources.uploads import FILE_COLUMNS

TYPED_LEDGER = "typed_ledger"
LEDGER_YEARS = "typed_ledger_years"
ROW_QUARANTINE = "quarantine/ledger_rows"
FILE_QUARANTINE = "quarantine/ledger_files"

# Lineage column stored with a reloaded ledger: the source file and record of each row.
SOURCE_RECORD_COLUMN = f"{METADATA_PREFIX}source"


def import_ledger_files(books: Books) -> JobResult:
    """Import uploaded ledger files of any encoding and layout into one table, quarantining incomplete files."""
    parsed_files_df = uploads.parse_ledger_files(books.read(UPLOADS))
    rejected_df = parsed_files_df.filter("missing_required <> ''").select(
        *FILE_COLUMNS, "missing_required"
    )
    with Outputs(books) as writer:
        writer.write(
            "imported_ledger_rows",
            uploads.extract_valid_ledger_records(parsed_files_df),
            records="count(*)",
        )
        writer.write(FILE_QUARANTINE, rejected_df, rejected_files="count(*)")
    return writer.result(books.stored("imported_ledger_rows").read())


def write_reloaded_ledger(
    writer: Outputs, paths: Sequence[str] = (), household_id: int | None = None
) -> None:
    """Write the ledger, replacing each reloaded household's rows with the records from ``paths`` (default: the uploads)."""
    books = writer.books
    if paths:
        parsed_files_df, records_df = files.open_ledgers(
            files.FileSource(books.spark, paths, household_id)
        )
    else:
        parsed_files_df = materialize(uploads.parse_ledger_files(books.read(UPLOADS)))
        records_df = uploads.extract_valid_ledger_records(parsed_files_df)
    records_df = materialize(records_df)
    ledger_df = books.ledger(optional=True)
    require_household_ids(records_df)
    household_ids_df = (
        parsed_files_df.filter("missing_required = ''")
        .select(HOUSEHOLD)
        .union(records_df.select(HOUSEHOLD))
    )
    reloaded_households_df = household_ids_df.dropna().distinct()
    unchanged_df = look_up(ledger_df, reloaded_households_df, [HOUSEHOLD], "left_anti")
    loaded_df = append_numbered(ledger_df, records_df, "row_no", files.FILE_ORDER)
    loaded_df = loaded_df.withColumn(
        SOURCE_RECORD_COLUMN, F.struct(*files.FILE_ORDER)
    ).drop(*files.FILE_ORDER)
    with writer:
        writer.write(
            FILE_QUARANTINE,
            parsed_files_df.filter("missing_required <> ''").select(
                *FILE_COLUMNS, "missing_required"
            ),
        )
        writer.write(
            LEDGER, unchanged_df.unionByName(loaded_df, allowMissingColumns=True)
        )
        writer.measure(reloaded_households_df, households_replaced="count(*)")
        writer.measure(unchanged_df, households_kept=F.count_distinct(HOUSEHOLD))
        writer.measure(records_df, rows_loaded="count(*)")


def reload_ledgers(
    books: Books, *, paths: Sequence[str] = (), household_id: int | None = None
) -> JobResult:
    """Replace the ledger rows of each household that has a valid ledger file, leaving other households unchanged.

    The result is the new ledger, with each row's origin and group.

    paths: files, folders or globs to read instead of the uploaded files
    household_id: the household that owns those files; defaults to a file's numeric folder name or its Household column
    """
    writer = Outputs(books)
    write_reloaded_ledger(writer, paths, household_id)
    ledger_df = books.spark.read.parquet(writer.written[LEDGER])
    with_origin_df = ledger_df.select(
        F.expr(f"if({SOURCE_RECORD_COLUMN} is null, 'kept', 'loaded') as origin"),
        F.coalesce(f"{SOURCE_RECORD_COLUMN}.file_id", "row_no").alias("source_no"),
        F.coalesce(f"{SOURCE_RECORD_COLUMN}.record_no", F.lit(0)).alias("record_no"),
        HOUSEHOLD,
        trim_whitespace(get_user_cell(ledger_df, OPTIONAL_COLUMNS["group_name"])).alias(
            "own_group"
        ),
        *LEDGER_FIELDS,
    )
    with_group_df = attach_group(
        with_origin_df, books.read(CATEGORIES, optional=True), default=""
    )
    group_name = F.coalesce("own_group", "group_name").alias("group_name")
    numbered_df = with_row_number(
        with_group_df, [HOUSEHOLD], ["source_no", "record_no"]
    )
    return writer.result(
        numbered_df.select(
            "origin",
            "source_no",
            "record_no",
            HOUSEHOLD,
            "pos",
            group_name,
            *LEDGER_FIELDS,
        )
    )


def restore_lost_ids(books: Books) -> JobResult:
    """Restore ids that a spreadsheet blanked or corrupted, where a ledger row unambiguously matches a pulled transaction."""
    ledger_df = books.ledger(["txn_id", "txn_date", "amount"])
    lost_ids_df = materialize(
        reconciliation.lost_ids(
            ledger_df, merges.get_latest_pulled_records(parse_pages(books.read(PAGES)))
        )
    )
    with Outputs(books) as writer:
        writer.write(LEDGER, reconciliation.with_restored_ids(ledger_df, lost_ids_df))
        writer.write(
            "lost_ids",
            lost_ids_df,
            **count_by_value("status", reconciliation.ID_STATUSES),
        )
    return writer.result(lost_ids_df)


def import_edit_files(books: Books) -> JobResult:
    """Import uploaded CSV and JSON edit files into one table of raw text values, quarantining all other files."""
    parsed_files_df = materialize(uploads.parse_edit_files(books.read(UPLOADS)))
    with Outputs(books) as writer:
        writer.write("imported_edits", uploads.extract_edit_records(parsed_files_df))
        writer.write(
            "quarantine/edit_files",
            parsed_files_df.filter("reason is not null").select(
                *FILE_COLUMNS, "reason"
            ),
        )
        writer.measure(
            parsed_files_df,
            edits="coalesce(sum(if(reason is null, size(edits), 0)), 0)",
            rejected_files="count(reason)",
        )
    return writer.result(books.stored("imported_edits").read())


def clean_ledger(books: Books) -> JobResult:
    """Write the ledger as a typed table partitioned by year, and quarantine invalid rows with their raw values.

    The result contains both valid and quarantined rows, with values cast where possible.
    """
    ledger_df = books.ledger(REQUIRED_FIELDS)
    categories_df = books.read(CATEGORIES, optional=True)
    valid_df = (
        cleaning.clean_ledger(attach_group(ledger_df, categories_df))
        .filter("invalid_fields = ''")
        .drop("invalid_fields")
    )
    with Outputs(books, label=uuid4().hex) as writer:
        writer.write(
            ROW_QUARANTINE,
            cleaning.find_invalid_rows(ledger_df),
            quarantined="count(*)",
        )
        years_df = books.spark.read.parquet(
            books.stored(LEDGER_YEARS).replace(
                periods.summarize_household_years(ledger_df), writer.label
            )
        )
        writer.write(
            TYPED_LEDGER,
            periods.with_years_back(valid_df, years_df),
            "parquet",
            periods.PARTITION_COLUMNS,
            typed="count(*)",
        )
    return writer.result(read_cleaned_rows(books))


def read_cleaned_ledger(books: Books) -> periods.CleanedLedger:
    """Read the latest complete output of :func:`clean_ledger`, casting quarantined values where possible.

    All tables are read from the same run, so a partially written run cannot drop or duplicate rows.
    """
    quarantine_table = books.stored(ROW_QUARANTINE)
    years_table = books.stored(LEDGER_YEARS)
    for typed_version in reversed(books.stored(TYPED_LEDGER).since(0)):
        if (
            typed_version.label
            and (quarantine_version := quarantine_table.find(typed_version.label))
            and (years_version := years_table.find(typed_version.label))
        ):
            with_group_df = attach_group(
                quarantine_table.load(quarantine_version),
                books.read(CATEGORIES, optional=True),
            )
            quarantined_df = cleaning.clean_ledger(with_group_df)
            schema_ddl = f"{quarantined_df.drop('invalid_fields').schema.toNullable().toDDL()}, years_back int"
            valid_df = books.spark.read.schema(schema_ddl).parquet(typed_version.folder)
            return periods.CleanedLedger(
                valid_df, quarantined_df, years_table.load(years_version)
            )
    raise SetupError("the ledger has not been cleaned yet")


def read_cleaned_rows(books: Books) -> DataFrame:
    """Return all rows of :func:`read_cleaned_ledger`. A ``txn_year`` filter scans only that year's files and the quarantine."""
    return read_cleaned_ledger(books).rows().drop("as_written")


def index_ledger(books: Books, *, buckets: int = 1024) -> JobResult:
    """Store the ledger bucketed and sorted by transaction, so that jobs keyed on id avoid shuffling it.

    Jobs that overwrite the ledger preserve this layout; a streaming job replaces it with its own.

    buckets: the number of bucket files, each read by one task; 0 disables bucketing
    """
    if buckets < 0:
        raise SetupError("the number of buckets cannot be negative")
    folder = books.stored(LEDGER).reindex(books.ledger(["txn_id"]), buckets)
    return JobResult(books.ledger(), {"buckets": buckets}, {LEDGER: folder})


def export_ledger_csv(books: Books) -> JobResult:
    """Export the ledger as CSV for manual editing, with each user column under its own header.

    The result is read back from the exported files.
    """
    ledger_df = books.ledger()
    position_columns = ("row_no", HOUSEHOLD)
    with Outputs(books) as writer:
        writer.write(
            "ledger.csv",
            with_headers(
                ledger_df.drop(*cleaning.get_stream_state_columns(ledger_df)),
                position_columns,
            ),
            "csv",
        )
    if not is_partitioned_by_layout(
        books.spark, folder := writer.written["ledger.csv"]
    ):
        return writer.result(read_ledger_export(books.spark, folder))
    exported_df = files.read_export(books.spark, folder, position_columns)
    return writer.result(
        exported_df.select(
            *[F.col(name).cast("bigint") for name in position_columns],
            *LEDGER_FIELDS,
            USER_COLUMNS,
        )
    )


def compact_ledger(books: Books) -> JobResult:
    """Deduplicate the stored ledger, keeping each transaction's last row and moving the rest to the superseded table."""
    writer = Outputs(books)
    ledger_df = books.indexed_ledger()
    metrics = {
        "superseded": "coalesce(sum(copies - 1), 0)",
        "conflicting": "count_if(conflicting)",
    }
    marked_df = merges.mark_duplicates(
        ledger_df, writer.keep(merges.find_duplicate_transactions(ledger_df), **metrics)
    )
    deduplicated_df = marked_df.filter("row_no = kept_row_no").drop("kept_row_no")
    # Write the superseded rows first, so that a failure between the two writes cannot lose data.
    with writer:
        writer.patch(SUPERSEDED, marked_df.filter("row_no <> kept_row_no"))
    with writer:
        writer.write(LEDGER, deduplicated_df.drop("copies", "conflicting"))
    return writer.result(without_index(deduplicated_df))


def build_history(books: Books) -> JobResult:
    """Write the version history of each transaction across all pulls."""
    history_df = audits.build_version_history(parse_pages(books.read(PAGES)))
    with Outputs(books) as writer:
        writer.write(
            "transaction_history",
            history_df,
            versions="count(*)",
            transactions="count_if(valid_to is null)",
        )
    return writer.result(books.stored("transaction_history").read())
