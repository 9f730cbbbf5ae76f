"""Jobs that load raw files into the stored tables."""

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import SetupError
from tallyhouse.functions.literals import quoted
from tallyhouse.jobs.outputs import JobResult, Outputs
from tallyhouse.operators.keyed import look_up
from tallyhouse.operators.ordered import append_numbered, max_or_zero, with_row_number
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import HOUSEHOLD, METADATA_PREFIX
from tallyhouse.sources import books as tables
from tallyhouse.sources import files
from tallyhouse.sources.books import Books

# High-water marks of replaced edits, whose acknowledgements may still be stored or may arrive later.
RETIRED_NUMBERS = "retired_edit_numbers"

_RECORD_NO_COLUMN = f"{METADATA_PREFIX}record_no"


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast to the table's schema, filling missing columns with null and keeping any extra columns at the end."""
    schema = StructType.fromDDL(tables.SCHEMAS[table])
    schema_cols = [
        (F.col(field.name) if field.name in df.columns else F.lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    extra_cols = [quoted(name) for name in df.columns if name not in schema.names]
    return df.select(*schema_cols, *extra_cols)


def _get_high_water_marks(books: Books) -> DataFrame:
    """Return a single row with the highest ``edit_no`` and ``batch_id`` ever stored or acknowledged."""
    used_ids = _conform_to_schema(
        books.read(tables.EDITS, optional=True), tables.EDITS
    ).select("edit_no", "batch_id")
    for other_ids in (
        books.read(tables.ACKS, optional=True).select("edit_no"),
        books.stored(RETIRED_NUMBERS).read(),
    ):
        used_ids = (
            used_ids
            if other_ids is None
            else used_ids.unionByName(other_ids, allowMissingColumns=True)
        )
    return used_ids.agg(*[F.max(name).alias(name) for name in used_ids.columns])


def assign_edit_numbers(books: Books, records: DataFrame) -> DataFrame:
    """Convert file records to edits, one batch per file, with numbers that cannot collide with any acknowledgement."""
    max_ids = materialize(_get_high_water_marks(books))
    batched = records.withColumn(
        "batch_id", F.col("file_id") + max_or_zero(max_ids, "batch_id")
    )
    return _conform_to_schema(
        append_numbered(max_ids, batched, "edit_no", files.FILE_ORDER), tables.EDITS
    )


def require_household_ids(records: DataFrame) -> None:
    """Raise ``SetupError`` if the records have a household column that contains nulls."""
    if (
        HOUSEHOLD in records.columns
        and not records.filter(F.isnull(HOUSEHOLD)).isEmpty()
    ):
        raise SetupError(
            "some rows belong to no household: name one, or put the files in a folder with its number"
        )


def load_files(
    books: Books,
    *,
    table: str,
    paths: Sequence[str],
    household_id: int | None = None,
    append: bool = False,
    list_name: str | None = None,
    raw_ids: bool = False,
    pull_kind: Literal["full", "unreviewed"] = "full",
    run_id: int = 1,
) -> JobResult:
    """Load CSV, JSON or text files into a stored table for use by downstream jobs.

    table: ledger_rows, review_queue, edit_rows, export_pages, id_requests, account_records, category_records,
        tag_records or term_lines
    paths: files, directories or globs
    household_id: household that owns the files; defaults to each file's numeric directory name or Household column
    append: append to the table instead of overwriting the files' households (or the whole table, if it is shared)
    list_name: for term files, the name of the term list; defaults to each file's name
    raw_ids: for edit files, read them in the legacy format
    pull_kind: for pages, the kind of pull that fetched them
    run_id: for pages, the run ID of that pull
    """
    readers = {
        tables.LEDGER: files.ledger_rows,
        tables.QUEUE: files.ledger_rows,
        tables.EDITS: files.older_edit_rows if raw_ids else files.edit_rows,
        tables.PAGES: partial(files.export_pages, pull_kind=pull_kind, run_id=run_id),
        tables.ID_REQUESTS: files.id_requests,
        tables.ACCOUNTS: files.account_records,
        tables.CATEGORIES: files.category_records,
        tables.TAGS: files.tag_records,
        tables.TERMS: partial(files.term_lines, list_name=list_name),
    }
    if table not in readers:
        raise SetupError(
            f"files can be loaded into {', '.join(readers)}, but not into {table!r}"
        )
    source = files.FileSource(books.spark, paths, household_id)
    records = materialize(readers[table](source))
    require_household_ids(records)
    existing = books.read(table, optional=True)
    if table == tables.EDITS:
        books.stored(RETIRED_NUMBERS).replace(_get_high_water_marks(books))
        new_rows = assign_edit_numbers(books, records)
    else:
        new_rows = _conform_to_schema(
            append_numbered(
                existing, records, tables.order_column(table), files.FILE_ORDER
            ),
            table,
        )
    new_rows = new_rows.drop(*files.FILE_ORDER)
    with Outputs(books) as out:
        # A queue patch replaces entire households, so appending to the queue requires a full rewrite.
        if append and table != tables.QUEUE:
            out.patch(table, new_rows)
        else:
            retained = (
                existing
                if append
                else _get_retained_rows(existing, records, source.listing)
            )
            out.write(table, retained.unionByName(new_rows, allowMissingColumns=True))
        out.measure(records, files="count(distinct file_id)", rows="count(*)")
    return out.result(books.read(table))


def load_ledger_file(
    books: Books, *, path: str, household_id: int | None = None, numbered: bool = False
) -> JobResult:
    """Load a single ledger CSV file of any size, preserving record order and replacing its households' rows.

    The file is read in parallel. The result contains the ledger rows loaded from it, each with its ``record_no``.

    path: the CSV file to load
    household_id: household that owns the file; defaults to its numeric directory name or Household column
    numbered: add each record's pos within its household to the result, which requires a sort
    """
    source = files.FileSource(books.spark, [path], household_id)
    if (count := source.listing.count()) != 1:
        raise SetupError(
            f"{path} should be one file that is not empty, but names {count}"
        )
    records = materialize(files.ledger_rows(source))
    ledger = books.ledger(optional=True)
    require_household_ids(records)
    new_rows = records.withColumn(
        "row_no", max_or_zero(ledger, "row_no") + F.col("record_no")
    ).drop("file_id")
    retained = _get_retained_rows(ledger, records, source.listing)
    with Outputs(books) as out:
        merged = retained.unionByName(
            new_rows.withColumnRenamed("record_no", _RECORD_NO_COLUMN),
            allowMissingColumns=True,
        )
        out.write(tables.LEDGER, merged)
        out.measure(records, records="count(*)", households=F.count_distinct(HOUSEHOLD))
    written_df = books.spark.read.parquet(out.written[tables.LEDGER]).withColumnRenamed(
        _RECORD_NO_COLUMN, "record_no"
    )
    written_df = written_df.filter("record_no is not null")
    return out.result(
        with_row_number(written_df, [HOUSEHOLD], ["record_no"])
        if numbered
        else written_df
    )


def _get_retained_rows(
    existing: DataFrame, records: DataFrame, file_listing: DataFrame
) -> DataFrame:
    """Return the existing rows of other households or term lists. A file with no records still clears its household."""
    if HOUSEHOLD in records.columns:
        households = (
            records.select(HOUSEHOLD).union(file_listing.select(HOUSEHOLD)).distinct()
        )
        return look_up(existing, households, [HOUSEHOLD], "left_anti")
    if "list_name" in records.columns:
        return existing.join(records, "list_name", "left_anti")
    return existing.limit(0)
