"""Helpers for the custom columns that users add to their files.

A file may have any number of them, with arbitrary headers, including blank and duplicate ones. They are therefore
stored as elements of a single array column, ``user_columns``, which every job passes through unchanged. This also
prevents name collisions with internal columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import collection_literal, null
from tallyhouse.functions.text import match_key, null_as_empty
from tallyhouse.schema import HEADERS, OPTIONAL_COLUMNS

USER_COLUMNS = "user_columns"

# Each element holds the column's 1-based position in the source file, its header and the row's raw value.
USER_COLUMNS_TYPE = "array<struct<column_no:int,header:string,value:string>>"


def has_user_columns(df: DataFrame) -> bool:
    """Check whether ``df`` has the user columns array. A string column of that name is just another user column."""
    return (USER_COLUMNS, USER_COLUMNS_TYPE) in df.dtypes


def user_columns(df: DataFrame) -> Column:
    """Return the user columns array, or an empty array if it is null or missing from ``df``."""
    empty_array = collection_literal([], USER_COLUMNS_TYPE)
    return (
        F.coalesce(USER_COLUMNS, empty_array) if has_user_columns(df) else empty_array
    )


def make_user_column(column_no: Column, header: Column, value: Column) -> Column:
    """Build one element of the user columns array."""
    return F.struct(
        column_no.alias("column_no"), header.alias("header"), value.alias("value")
    )


def get_user_cell(df: DataFrame, headers: Sequence[str]) -> Column:
    """Return the user column value for the first of ``headers`` present in the row.

    Headers are compared trimmed and case-insensitively, and the last column is used if a header is duplicated. An
    empty cell yields an empty string; the result is null only if the row has no matching column.
    """

    def get_last_value(header: str) -> Column:
        matching_columns = F.filter(
            USER_COLUMNS, lambda column: match_key(column.header) == header.lower()
        )
        return F.try_element_at(
            F.transform(matching_columns, lambda column: null_as_empty(column.value)),
            F.lit(-1),
        )

    return (
        F.coalesce(*map(get_last_value, headers))
        if has_user_columns(df)
        else null("string")
    )


def get_optional_cell(df: DataFrame, name: str) -> Column:
    """Return one of the ``OPTIONAL_COLUMNS``, falling back to the user columns if ``df`` has no column of that name."""
    return (
        F.col(name)
        if name in df.columns
        else get_user_cell(df, [name, *OPTIONAL_COLUMNS[name]])
    )


def split_user_columns(columns: Column) -> tuple[Column, Column]:
    """Split the user columns into those written before the standard columns and those written after.

    When headers are duplicated, the last one is read as the standard column. A user column whose header collides with
    a standard one must therefore come first to be read back as a user column.
    """

    def has_standard_header(column: Column) -> Column:
        return match_key(column.header).isin(
            [header.lower() for header in HEADERS.values()]
        )

    return F.filter(columns, has_standard_header), F.filter(
        columns, lambda column: ~has_standard_header(column)
    )
