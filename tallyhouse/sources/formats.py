"""File readers and writers, configured so that values round-trip unchanged."""

from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.literals import quoted
from tallyhouse.functions.user_columns import (
    USER_COLUMNS,
    USER_COLUMNS_TYPE,
    split_user_columns,
    has_user_columns,
    user_columns,
)
from tallyhouse.runtime.filesystem import list_names
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import LEDGER_FIELDS, HEADERS, HOUSEHOLD

# Column name to CSV header mappings for the category and account exports.
CATEGORY_GROUP_HEADERS = {
    "category_name": "Category Name",
    "category_id": "Category ID",
    "group_name": "Group Name",
    "group_id": "Group ID",
}
ACCOUNT_HEADERS = {
    "account": "Account",
    "account_id": "Account ID",
    "account_group": "Account Group",
    "group_key": "Account Group Key",
    "account_type": "Account Type",
    "type_key": "Account Type Key",
    "account_subtype": "Account Subtype",
    "subtype_key": "Account Subtype Key",
    "institution": "Institution",
    "current_balance": "Current Balance",
    "display_balance": "Display Balance",
    "is_asset": "Is Asset",
    "include_in_net_worth": "Include In Net Worth",
    "include_balance_in_net_worth": "Include Balance In Net Worth",
    "hide_from_list": "Hide From List",
    "hide_transactions_from_reports": "Hide Transactions From Reports",
    "is_manual": "Is Manual",
    "sync_disabled": "Sync Disabled",
    "deactivated_at": "Deactivated At",
    "transactions_count": "Transactions Count",
    "holdings_count": "Holdings Count",
}

SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# A hook applied to a DataFrame just before it is written, so it observes each row exactly once.
WriteObserver = Callable[[DataFrame], DataFrame]

# Roughly the row limit of a spreadsheet.
_RECORDS_PER_FILE = 1_000_000

_LAYOUT_COLUMN = "layout"
_WRITE_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": _RECORDS_PER_FILE,
    },
    "json": {"ignoreNullFields": "false"},
}

# Without enforceSchema=false, Spark would bind the columns of a reordered file by position.
_CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
}


def unwatched(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the default, no-op write observer."""
    return rows


def _save(
    rows: DataFrame,
    folder: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: object,
) -> None:
    writer = (
        rows.write.format(file_format)
        .options(**_WRITE_OPTIONS.get(file_format, {}))
        .option(SUCCESS_MARKER_CONF, True)
    )
    (writer.partitionBy(*partition_by) if partition_by else writer).save(
        folder, **options
    )


def _write_by_layout(
    rows: DataFrame, folder: str, user_col_counts: Sequence[int]
) -> None:
    """Write CSV files partitioned by header layout, each with its own header and with row order preserved.

    Headers are written as data rows, so any number of layouts is supported. Runs one write per distinct column count.
    """
    base_cols = [name for name in rows.columns if name != USER_COLUMNS]
    ledger_start = next(
        (idx for idx, name in enumerate(base_cols) if name in HEADERS.values()),
        len(base_cols),
    )
    before, after = split_user_columns(user_columns(rows))

    def build_line(cols: list[Column], field: str) -> Column:
        return F.concat(
            F.array(*cols[:ledger_start]),
            before[field],
            F.array(*cols[ledger_start:]),
            after[field],
        )

    lines_df = rows.select(
        build_line([F.lit(name) for name in base_cols], "header").alias("header"),
        build_line(
            [F.col(quoted(name)).cast("string") for name in base_cols], "value"
        ).alias("cells"),
        F.monotonically_increasing_id().alias("line_no"),
    )
    part_id = F.format_string("%013d", F.expr(f"line_no div {_RECORDS_PER_FILE}"))
    partition_exprs = {
        "width": F.size("header"),
        _LAYOUT_COLUMN: F.md5(F.to_json("header")),
        "part": part_id,
    }
    lines_df = materialize(
        lines_df.withColumns(partition_exprs), partition_by=["width"]
    )
    file_keys = [_LAYOUT_COLUMN, "part"]
    for user_col_count in user_col_counts:
        records_df = lines_df.filter(F.col("width") == len(base_cols) + user_col_count)
        headers_df = records_df.select(*file_keys, "header", F.lit(-1)).distinct()
        output_df = (
            records_df.select(*file_keys, "cells", "line_no")
            .union(headers_df)
            .repartition(*file_keys)
        )
        cell_exprs = [
            f"cells[{idx}] as c{idx}" for idx in range(len(base_cols) + user_col_count)
        ]
        is_last = user_col_count == user_col_counts[-1]
        options = {
            "mode": "append",
            "header": False,
            "maxRecordsPerFile": 0,
            SUCCESS_MARKER_CONF: is_last,
        }
        _save(
            output_df.sortWithinPartitions(*file_keys, "line_no").selectExpr(
                *file_keys, *cell_exprs
            ),
            folder,
            "csv",
            file_keys,
            **options,
        )


def is_partitioned_by_layout(spark: SparkSession, folder: str) -> bool:
    """Return whether a CSV folder is partitioned by header layout, which is the case when it has user columns."""
    return any(
        name.startswith(f"{_LAYOUT_COLUMN}=") for name in list_names(spark, folder)
    )


def write_files(
    rows: DataFrame,
    folder: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    observer: WriteObserver = unwatched,
) -> None:
    """Write to a folder that must not exist yet, and add a ``_SUCCESS`` marker on completion.

    For CSV, user columns are expanded under their original headers and other nested values are serialized as JSON.
    """
    if file_format == "csv":
        nested_cols = [
            name
            for name, data_type in rows.dtypes
            if "<" in data_type and data_type != USER_COLUMNS_TYPE
        ]
        rows = (
            rows.withColumns({name: F.to_json(quoted(name)) for name in nested_cols})
            if nested_cols
            else rows
        )
        if has_user_columns(rows):
            user_col_counts = rows.agg(
                F.collect_set(F.size(user_columns(rows)))
            ).first()[0]
            if any(user_col_counts):
                return _write_by_layout(observer(rows), folder, user_col_counts)
            rows = rows.drop(USER_COLUMNS)
    return _save(observer(rows), folder, file_format, partition_by)


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | str | None = None,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Read UTF-8 CSV files with a header row, as strings unless a schema is given. A header mismatch fails the read.

    Empty values are null. With ``keep_empty``, a quoted empty value is read as an empty string.
    """
    reader = spark.read.options(**_CSV_READ_OPTIONS)
    if keep_empty:
        reader = reader.option("nullValue", uuid4().hex)
    return reader.csv(location, schema=schema)


def with_headers(
    rows: DataFrame, leading_cols: Sequence[str], headers: Mapping[str, str] = HEADERS
) -> DataFrame:
    """Select ``leading_cols``, then the columns in ``headers`` renamed to their headers, then all remaining columns."""
    other_cols = [
        name
        for name in rows.columns
        if name not in leading_cols and name not in headers
    ]
    return rows.select(*map(quoted, (*leading_cols, *headers, *other_cols))).toDF(
        *leading_cols, *headers.values(), *other_cols
    )


def read_ledger_export(spark: SparkSession, location: str) -> DataFrame:
    """Read a ledger that was exported for manual editing, validating its header against the export schema."""
    fields_ddl = ", ".join(f"`{header}` string" for header in HEADERS.values())
    return read_csv(
        spark, location, f"row_no bigint, {HOUSEHOLD} bigint, {fields_ddl}"
    ).toDF("row_no", HOUSEHOLD, *LEDGER_FIELDS)
