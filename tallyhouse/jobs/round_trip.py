"""End-to-end job from uploaded ledger files to exported files, preserving all user-defined columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.user_columns import (
    USER_COLUMNS,
    split_user_columns,
    user_columns,
)
from tallyhouse.jobs.cycle import edit_stage, refresh_stage
from tallyhouse.jobs.edits import APPLIED_EDIT
from tallyhouse.jobs.exports import ACTION_COLUMN
from tallyhouse.jobs.outputs import JobResult, Outputs
from tallyhouse.jobs.upkeep import (
    SOURCE_RECORD_COLUMN,
    export_ledger_csv,
    write_reloaded_ledger,
)
from tallyhouse.operators.keyed import look_up
from tallyhouse.schema import LEDGER_FIELDS, HOUSEHOLD
from tallyhouse.sources.books import LEDGER, Books


def run_file_cycle(
    books: Books, *, paths: Sequence[str] = (), household_id: int | None = None
) -> JobResult:
    """Load ledger files, refresh them from the pulls, apply the accepted edits, and export the ledger back to CSV.

    The full ledger is written after each stage. The result has one row per loaded record, read back from the export:
    its ledger fields, its user columns with their positions in the source file, and its refresh and edit lineage.

    paths: files, folders or globs to read instead of the uploaded files
    household_id: the household that owns those files; defaults to the numeric name of each file's folder
    """
    writer = Outputs(books)

    def read_latest_ledger() -> DataFrame:
        return books.spark.read.parquet(writer.written[LEDGER])

    write_reloaded_ledger(writer, paths, household_id)
    column_positions = F.concat(*split_user_columns(F.col(USER_COLUMNS)))[
        "column_no"
    ].alias("places")
    loaded_df = (
        read_latest_ledger()
        .filter(F.isnotnull(SOURCE_RECORD_COLUMN))
        .select("row_no", f"{SOURCE_RECORD_COLUMN}.*", column_positions)
    )
    with writer:
        refresh_stage(writer)
    refreshed_df = (
        read_latest_ledger()
        .filter(f"{ACTION_COLUMN} = 'updated'")
        .selectExpr("row_no", "true as refreshed")
    )
    with writer:
        edit_stage(writer)
    edited_df = (
        read_latest_ledger().selectExpr("row_no", f"{APPLIED_EDIT} as edit_no").dropna()
    )
    export_result = export_ledger_csv(books)
    writer.written.update(export_result.written)

    exported_df = export_result.rows
    lineage_df = loaded_df.join(refreshed_df, "row_no", "left").join(
        edited_df, "row_no", "left"
    )
    records_df = look_up(exported_df, lineage_df, ["row_no"], "inner", sparse=True)
    renumbered_user_columns = F.zip_with(
        user_columns(exported_df),
        "places",
        lambda column, position: column.withField("column_no", position),
    )
    lineage_columns = [
        "file_id",
        "record_no",
        HOUSEHOLD,
        F.isnotnull("refreshed").alias("refreshed"),
        "edit_no",
    ]
    return writer.result(
        records_df.select(
            *lineage_columns,
            *LEDGER_FIELDS,
            renumbered_user_columns.alias(USER_COLUMNS),
        )
    )
