"""Clean and parse hand-edited text into a typed ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import MissingColumnsError
from tallyhouse.functions.cells import (
    is_invalid,
    is_true,
    join_matching_names,
    parse_cell,
)
from tallyhouse.functions.literals import null, quoted
from tallyhouse.functions.numbers import null_as_zero
from tallyhouse.functions.text import (
    WHITE_SPACE,
    trim_to_null,
    empty_as_null,
    deduplicate_ignore_case,
    is_not_blank,
    label,
    split_tags,
)
from tallyhouse.functions.user_columns import (
    USER_COLUMNS,
    USER_COLUMNS_TYPE,
    has_user_columns,
    make_user_column,
    user_columns,
)
from tallyhouse.schema import (
    LEDGER_FIELDS,
    PARSED_FIELDS,
    STREAM_STATE_COLUMNS,
    accepted_headers,
)


def require_columns(rows: DataFrame, required: Sequence[str], table: str) -> None:
    """Raise a single ``MissingColumnsError`` listing all missing required columns, if there are any."""
    missing = [name for name in required if name not in rows.columns]
    if missing:
        raise MissingColumnsError(table, missing)


def standardize_columns(rows: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
    """Rename ledger fields to their standard names and pack the rest, except ``passthrough``, into the user columns.

    Headers are trimmed and matched case-insensitively. Among duplicate headers, the last one is used.
    """
    dtypes = rows.dtypes
    name_by_index = {
        rows.columns.index(name): name
        for name in passthrough
        if name in rows.columns and name not in LEDGER_FIELDS
    }
    index_by_normalized_name = {
        name.strip(WHITE_SPACE).lower(): index for index, (name, _) in enumerate(dtypes)
    }
    index_by_name = {name: index for index, (name, _) in enumerate(dtypes)}
    for field in LEDGER_FIELDS:
        candidates = [
            index_by_name.get(field),
            *(
                index_by_normalized_name.get(header)
                for header in (*accepted_headers(field), field)
            ),
        ]
        if matches := [index for index in candidates if index is not None]:
            name_by_index[matches[0]] = field
    if has_user_columns(rows):
        name_by_index[dtypes.index((USER_COLUMNS, USER_COLUMNS_TYPE))] = USER_COLUMNS
    new_names = [
        name_by_index.get(index, f"_user_{index}") for index in range(len(dtypes))
    ]
    rows = rows if new_names == rows.columns else rows.toDF(*new_names)

    new_user_columns = []
    for index, (header, data_type) in enumerate(dtypes):
        if index not in name_by_index:
            value = (
                F.to_json(new_names[index])
                if "<" in data_type
                else F.col(new_names[index]).cast("string")
            )
            new_user_columns.append(
                make_user_column(F.lit(index + 1), F.lit(header), value)
            )
    if not new_user_columns:
        return rows
    retained_columns = [
        quoted(name)
        for _, name in sorted(name_by_index.items())
        if name != USER_COLUMNS
    ]
    return rows.select(
        *retained_columns,
        F.concat(user_columns(rows), F.array(*new_user_columns)).alias(USER_COLUMNS),
    )


def get_stream_state_columns(rows: DataFrame) -> list[str]:
    """Return the columns of a stored table that hold per-row streaming state."""
    return [
        name
        for name, data_type in rows.dtypes
        if data_type.partition("<")[0] == STREAM_STATE_COLUMNS.get(name)
    ]


def conform_schema(
    rows: DataFrame,
    required: Sequence[str] = (),
    table: str = "the ledger",
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Conform a table to the eleven string ledger fields, regardless of its input headers.

    Missing fields are added as nulls, or raise an error if ``required``. Any other column that is not in
    ``required`` or ``passthrough`` becomes a user column.
    """
    rows = standardize_columns(rows, [*required, *passthrough])
    require_columns(rows, required, table)
    dtypes = dict(rows.dtypes)
    string_columns = {
        field: F.col(field).cast("string") if field in dtypes else null("string")
        for field in LEDGER_FIELDS
        if dtypes.get(field) != "string"
    }
    return rows.withColumns(string_columns) if string_columns else rows


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but keep downstream filters from re-evaluating expensive expressions.

    Predicate pushdown inlines a column's expression into each filter, so a date could be parsed three times per row.
    Spark does not push these filters past a generator, so a single-element array acts as an optimization barrier.
    """
    extended = rows.withColumns(columns)
    other_columns = [quoted(name) for name in extended.columns if name not in columns]
    generated = extended.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(columns)})))"
    )
    return (
        generated
        if generated.columns == extended.columns
        else generated.select(*map(quoted, extended.columns))
    )


def get_typed_column(rows: DataFrame, field: str) -> Column:
    """Return a field as a typed column, parsing it unless it is already typed, as in a cleaned ledger."""
    return parse_cell(field) if (field, "string") in rows.dtypes else F.col(field)


def with_types(rows: DataFrame, fields: Sequence[str] = LEDGER_FIELDS) -> DataFrame:
    """Parse string fields into typed columns. Blank and invalid values become null."""
    return rows.withColumns({field: parse_cell(field) for field in fields})


def filter_valid_rows(rows: DataFrame, *fields: str) -> DataFrame:
    """Parse the given fields and keep the rows where all of them are valid."""
    parsed = evaluate_once(
        rows, **{field: get_typed_column(rows, field) for field in fields}
    )
    return parsed.filter(" and ".join(f"{field} is not null" for field in fields))


def with_amount_or_zero(rows: DataFrame) -> DataFrame:
    """Parse the amount, defaulting to zero, for reports that still count rows with a blank or invalid amount."""
    return rows.withColumn("amount", null_as_zero(get_typed_column(rows, "amount")))


def with_labels(
    rows: DataFrame, fields: Sequence[str] = ("account", "merchant", "category")
) -> DataFrame:
    """Trim the fields that reports group by, and replace blanks with a placeholder label."""
    return rows.withColumns({field: label(field) for field in fields})


def drop_hidden_rows(rows: DataFrame) -> DataFrame:
    """Drop rows flagged as hidden. Rows with an unparseable flag are kept."""
    return rows.filter(~get_typed_column(rows, "hidden").eqNullSafe(True))


def unreviewed(rows: DataFrame) -> DataFrame:
    """Return the rows flagged for review."""
    return rows.filter(is_true("needs_review"))


def expenses(rows: DataFrame, *, dated: bool = True) -> DataFrame:
    """Return rows with a valid negative amount, adding its absolute value as ``flow``.

    With ``dated``, a valid date is also required.
    """
    valid_rows = (
        filter_valid_rows(rows, "amount", "txn_date")
        if dated
        else filter_valid_rows(rows, "amount")
    )
    return valid_rows.filter("amount < 0").withColumn("flow", F.abs("amount"))


def filter_named_merchants(rows: DataFrame, *, fold: bool = False) -> DataFrame:
    """Trim the merchant, lowercase it if ``fold`` is set, and drop rows where it is blank."""
    merchant = trim_to_null("merchant")
    return evaluate_once(rows, merchant=F.lower(merchant) if fold else merchant).filter(
        "merchant is not null"
    )


def explode_tags(rows: DataFrame, *, distinct: bool = False) -> DataFrame:
    """Explode to one row per ``tag``. ``distinct`` deduplicates case-insensitively, keeping the first spelling."""
    tagged = rows.filter("tags <> ''").withColumn("_tags", split_tags("tags"))
    return tagged.withColumn(
        "tag", F.explode(deduplicate_ignore_case("_tags") if distinct else "_tags")
    ).drop("_tags")


def find_invalid_rows(
    ledger: DataFrame, fields: Sequence[str] = PARSED_FIELDS
) -> DataFrame:
    """Return the raw rows where any of ``fields`` is non-blank but unparseable, naming those in ``invalid_fields``."""
    invalid_fields = join_matching_names({field: is_invalid(field) for field in fields})
    return evaluate_once(ledger, invalid_fields=invalid_fields).filter(
        "invalid_fields <> ''"
    )


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Parse and normalize every field. ``invalid_fields`` lists the fields that were non-blank but unparseable.

    Reports show some fields verbatim. When normalization changes one of them, ``as_written`` keeps the raw value.
    """
    normalized = {
        "txn_id": trim_to_null("txn_id"),
        "tags": F.array_join(split_tags("tags"), ","),
        "notes": trim_to_null("notes"),
    }
    raw_values = [
        F.nullif(F.col(field), empty_as_null(value)).alias(field)
        for field, value in normalized.items()
    ]
    parsed = evaluate_once(
        ledger, **{f"_{field}": parse_cell(field) for field in PARSED_FIELDS}
    )
    cleaned = parsed.withColumns(
        {
            **normalized,
            "as_written": F.struct(*raw_values),
            "txn_year": F.year("_txn_date"),
            "invalid_fields": join_matching_names(
                {
                    field: F.isnull(f"_{field}") & is_not_blank(field)
                    for field in PARSED_FIELDS
                }
            ),
            "raw_name": trim_to_null("raw_name"),
            **{field: F.col(f"_{field}") for field in PARSED_FIELDS},
        }
    )
    return with_labels(cleaned).drop(*[f"_{field}" for field in PARSED_FIELDS])


def as_written(cleaned_rows: DataFrame) -> DataFrame:
    """Restore the raw values of the fields that reports show verbatim in the output of :func:`clean_ledger`."""
    fields = cleaned_rows.schema["as_written"].dataType.names
    restored = {
        field: F.coalesce(f"as_written.{field}", empty_as_null(field))
        for field in fields
    }
    return cleaned_rows.withColumns(restored).drop("as_written")
