"""Parse user-uploaded files, each of which has its own encoding and header.

Spark's CSV reader supports one encoding and one schema per scan, which would require listing and grouping all files
up front. Instead, each file is one row that is decoded, split and mapped to its own header by column expressions.

A file in storage may be too large for a single row. Such files arrive *pre-split*: as a row with the ``header``,
and a second DataFrame with the ``records``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import is_false, join_matching_names
from tallyhouse.functions.literals import ColumnOrName, collection_literal
from tallyhouse.functions.text import empty_as_null, is_not_blank, match_key
from tallyhouse.functions.user_columns import USER_COLUMNS, make_user_column
from tallyhouse.operators.cleaning import evaluate_once
from tallyhouse.operators.keyed import look_up
from tallyhouse.schema import (
    LEDGER_FIELDS,
    REQUIRED_FIELDS,
    EDITABLE_FIELDS,
    HEADERS,
    HOUSEHOLD,
    accepted_headers,
)
from tallyhouse.sources.json_text import with_parsed_json

# Legacy edit files reference categories by id and use service field names or export headers, listed in priority order.
LEGACY_HEADERS = {
    "txn_id": ("id", "transaction id", "transaction_id"),
    "merchant": ("merchant_name", "merchant"),
    "category_id": ("category_id", "category id"),
    "notes": ("notes",),
    "hidden": ("hide_from_reports", "hide from reports"),
    "needs_review": ("needs_review", "needs review"),
}
EDIT_HEADERS = {field: HEADERS[field] for field in EDITABLE_FIELDS}

# File metadata columns written to quarantine tables.
FILE_COLUMNS = ("file_id", HOUSEHOLD, "file_name", "encoding")

# Windows-1252 differs from Latin-1 only at bytes 0x80 to 0x9F, five of which it leaves undefined.
_C1_CONTROLS = {
    chr(byte): bytes([byte]).decode("cp1252", errors="ignore")
    for byte in range(0x80, 0xA0)
}
_CP1252_TRANSLATION = {control: char for control, char in _C1_CONTROLS.items() if char}
_CP1252_UNDEFINED_PATTERN = (
    "["
    + "".join(control for control in _C1_CONTROLS if control not in _CP1252_TRANSLATION)
    + "]"
)

# RFC 4180. Possessive quantifiers keep matching linear in time, even for long quoted fields.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def is_undefined_in_cp1252(latin1_text: ColumnOrName) -> Column:
    """Check whether text decoded as Latin-1 contains a byte that is undefined in Windows-1252."""
    return F.rlike(latin1_text, F.lit(_CP1252_UNDEFINED_PATTERN))


def detect_encoding(
    is_utf8: Column, has_bom: Column, has_undefined_bytes: Column
) -> Column:
    """Return the first valid encoding: UTF-8 (with or without a BOM), then Windows-1252, then Latin-1."""
    utf8_encoding = F.when(has_bom, "utf-8-sig").otherwise("utf-8")
    return (
        F.when(is_utf8, utf8_encoding)
        .when(has_undefined_bytes, "latin-1")
        .otherwise("cp1252")
    )


def decode_content(content: Column) -> Column:
    """Decode binary content to text using the row's ``encoding`` column."""
    latin1_text = F.decode(content, "ISO-8859-1")
    return (
        F.when(
            F.expr("encoding = 'cp1252'"),
            F.translate(
                latin1_text,
                "".join(_CP1252_TRANSLATION),
                "".join(_CP1252_TRANSLATION.values()),
            ),
        )
        .when(F.expr("encoding = 'latin-1'"), latin1_text)
        .otherwise(content.cast("string"))
    )


def decode_files(files_df: DataFrame) -> DataFrame:
    """Replace the binary ``content`` column with the detected ``encoding`` and the decoded ``text``."""
    is_utf8 = F.expr("is_valid_utf8(cast(content as string))")
    has_bom = F.expr("substring(content, 1, 3) = X'EFBBBF'")
    encoding = detect_encoding(
        is_utf8, has_bom, is_undefined_in_cp1252(F.decode("content", "ISO-8859-1"))
    )
    text = decode_content(
        F.expr("if(encoding = 'utf-8-sig', substring(content, 4), content)")
    )
    filled_df = files_df.withColumn("content", F.expr("coalesce(content, X'')"))
    return (
        filled_df.withColumn("encoding", encoding)
        .withColumn("text", text)
        .drop("content")
    )


def split_csv_records(text: ColumnOrName) -> Column:
    """Split CSV text into non-empty records. A quoted line break does not end a record."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields. Records without quotes use a plain split on commas."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, "^" + _QUOTED_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        return F.concat(unescaped, F.regexp_replace(field, "^" + _QUOTED_PATTERN, ""))

    return F.when(
        record.contains('"'), F.transform(_fields(record), unquote)
    ).otherwise(F.split(record, ","))


def _split_csv(files_df: DataFrame, text: ColumnOrName) -> DataFrame:
    """Add the ``header`` fields and the data ``records`` of each file."""
    lines_df = evaluate_once(files_df, _lines=split_csv_records(text))
    header = F.coalesce(
        split_csv_fields(F.expr("get(_lines, 0)")),
        collection_literal([], "array<string>"),
    )
    return evaluate_once(
        lines_df, header=header, records=F.expr("slice(_lines, 2, size(_lines))")
    ).drop("_lines")


def find_column_position(names_col: str, *candidates: str) -> Column:
    """Return the 1-based position of the first candidate found in array ``names_col``, using its last occurrence."""
    reverse_positions = [
        F.nullif(F.array_position(F.reverse(names_col), name), F.lit(0))
        for name in candidates
    ]
    return (F.size(names_col) + 1 - F.coalesce(*reverse_positions)).cast("int")


def _resolve_headers(
    files_df: DataFrame, headers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Split CSV files and add ``places``, the position of each column's highest-priority lowercase header."""
    split_df = (
        files_df
        if "header" in files_df.columns
        else _split_csv(decode_files(files_df), "text").drop("text")
    )
    positions = F.struct(
        *[
            find_column_position("_names", *names).alias(column)
            for column, names in headers.items()
        ]
    )
    normalized_df = evaluate_once(
        split_df, _names=F.transform("header", lambda name: match_key(name))
    )
    return evaluate_once(normalized_df, places=positions).drop("_names")


def _get_mapped_field(column: str) -> Column:
    return empty_as_null(F.try_element_at("record", f"places.{column}"))


def parse_ledger_files(uploads_df: DataFrame) -> DataFrame:
    """Return one row per ledger file with its encoding, header, records and field positions (``places``)."""
    resolved_df = _resolve_headers(
        uploads_df.filter("file_kind = 'ledger'"),
        {field: accepted_headers(field) for field in LEDGER_FIELDS},
    )
    mapped_positions = F.array(*[f"places.{field}" for field in LEDGER_FIELDS])
    return resolved_df.withColumns(
        {
            "missing_required": join_matching_names(
                {field: F.isnull(f"places.{field}") for field in REQUIRED_FIELDS}
            ),
            "extra_places": F.array_except(
                F.expr("transform(header, (name, index) -> index + 1)"),
                mapped_positions,
            ),
        }
    )


def audit_ledger_files(files_df: DataFrame) -> DataFrame:
    """Report each file's encoding and potential import issues: ragged records and unknown or missing columns."""
    ragged_records = F.filter(
        "records", lambda record: F.size(split_csv_fields(record)) != F.size("header")
    )
    return files_df.select(
        "file_id",
        HOUSEHOLD,
        "encoding",
        F.expr("bigint(size(records)) as record_count"),
        F.size(ragged_records).cast("bigint").alias("ragged_count"),
        F.expr("size(extra_places) as extra_columns"),
        "missing_required",
    )


def _explode_records(files_df: DataFrame, records_col: str) -> DataFrame:
    exploded_df = files_df.select(
        "*", F.posexplode(records_col).alias("record_no", "record")
    ).drop(records_col)
    return exploded_df.withColumn("record_no", F.expr("bigint(record_no + 1)"))


def _split_records(files_df: DataFrame, records_df: DataFrame | None) -> DataFrame:
    """Return one row per record with its parsed fields (``record``), raw ``record_text`` and file columns."""
    rows_df = (
        _explode_records(files_df, "records")
        if records_df is None
        else look_up(records_df, files_df, ["file_id"], "inner")
    )
    return evaluate_once(
        rows_df.withColumn("record_text", F.col("record")),
        record=split_csv_fields(F.col("record")),
    )


def extract_all_ledger_records(
    files_df: DataFrame,
    records_df: DataFrame | None = None,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Extract all records, with a string column per field in ``places`` and unmapped fields as user columns.

    If a file has no id column, the 0-based record index is used as the id. With ``keep_empty``, a quoted empty field
    is kept as an empty string instead of becoming null.
    """

    def build_user_column(position: Column) -> Column:
        return make_user_column(
            position,
            F.element_at("header", position),
            empty_as_null(F.try_element_at("record", position)),
        )

    def extract_field(column: str) -> Column:
        is_quoted_empty = (
            F.try_element_at(_fields(F.col("record_text")), f"places.{column}") == '""'
        )
        empty_value = F.when(F.col("record_text").contains('""') & is_quoted_empty, "")
        return (
            F.coalesce(_get_mapped_field(column), empty_value)
            if keep_empty
            else _get_mapped_field(column)
        )

    field_exprs = {
        column: extract_field(column)
        for column in files_df.schema["places"].dataType.names
    }
    field_exprs["txn_id"] = F.when(
        F.isnull("places.txn_id"), F.expr("string(record_no - 1)")
    ).otherwise(field_exprs["txn_id"])
    field_exprs[USER_COLUMNS] = F.transform("extra_places", build_user_column)
    rows_df = _split_records(files_df, records_df).withColumns(field_exprs)
    return rows_df.select(
        *dict.fromkeys(
            ["file_id", HOUSEHOLD, "record_no", *field_exprs, "missing_required"]
        )
    )


def extract_valid_ledger_records(
    files_df: DataFrame, records_df: DataFrame | None = None
) -> DataFrame:
    """Extract the records of files that have all required columns."""
    return extract_all_ledger_records(
        files_df.filter("missing_required = ''"), records_df
    ).drop("missing_required")


def parse_legacy_edit_files(uploads_df: DataFrame) -> DataFrame:
    """Return one row per CSV file of any kind, with ``problem`` set if it is not a valid legacy edit file."""
    resolved_df = _resolve_headers(
        uploads_df.filter(F.lower("file_name").endswith(".csv")), LEGACY_HEADERS
    )
    is_id_missing = F.isnull("places.txn_id")
    is_review_missing = F.isnull("places.needs_review")
    problem = F.when(is_id_missing, "no_id_column").when(
        is_review_missing, "no_review_column"
    )
    return resolved_df.withColumn("problem", problem)


def extract_legacy_edit_records(
    files_df: DataFrame, records_df: DataFrame | None = None
) -> DataFrame:
    """Extract edits from valid legacy files. ``to_push`` flags those that mark an identified transaction as reviewed."""
    present_fields = [
        F.when(F.isnotnull(f"places.{column}"), column)
        for column in LEGACY_HEADERS
        if column != "txn_id"
    ]
    record_household = F.try_element_at(
        "record", find_column_position("header", HOUSEHOLD)
    ).try_cast("bigint")
    rows_df = _split_records(files_df.filter("problem is null"), records_df)
    return rows_df.withColumns(
        {column: _get_mapped_field(column) for column in LEGACY_HEADERS}
    ).select(
        "file_id",
        "record_no",
        F.coalesce(HOUSEHOLD, record_household).alias(HOUSEHOLD),
        F.array_compact(F.array(*present_fields)).alias("present"),
        (is_not_blank("txn_id") & is_false("needs_review")).alias("to_push"),
        *LEGACY_HEADERS,
    )


def _pair_with_header(record: Column) -> Column:
    """Convert a CSV record to a struct of header ``names`` and field ``values``."""
    return F.struct(F.expr("header as names"), split_csv_fields(record).alias("values"))


def _with_header_names(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    return evaluate_once(
        look_up(records_df, files_df, ["file_id"], "inner"),
        record=_pair_with_header(F.col("record")),
    )


def _value(name: str) -> Column:
    return F.try_element_at("record.values", find_column_position("record.names", name))


def _select_fields(
    records_df: DataFrame, headers: Mapping[str, str], *extra_cols: Column
) -> DataFrame:
    """Select fields by exact header match. If the file has no household, read it from each record instead."""
    household = F.coalesce(HOUSEHOLD, _value(HOUSEHOLD).try_cast("bigint")).alias(
        HOUSEHOLD
    )
    field_cols = [_value(header).alias(name) for name, header in headers.items()]
    return records_df.select(
        "file_id", household, "record_no", *extra_cols, *field_cols
    )


def extract_csv_columns(
    files_df: DataFrame, records_df: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Extract a string column for each of ``headers`` from pre-split files. Empty and missing fields become null."""
    fields_df = _select_fields(_with_header_names(files_df, records_df), headers)
    return fields_df.withColumns({name: empty_as_null(name) for name in headers})


def parse_edit_files(uploads_df: DataFrame) -> DataFrame:
    """Return one row per edit file, with its ``edits`` as arrays of names and values, or a rejection ``reason``."""
    suffix = F.lower(F.regexp_extract("file_name", r"\.([^.]*)\z", 1))
    files_df = decode_files(uploads_df.filter("file_kind = 'edits'")).withColumn(
        "suffix", suffix
    )
    files_df = with_parsed_json(
        files_df,
        "objects",
        F.expr("if(suffix = 'json', text, null)"),
        "array<map<string,string>>",
    )
    files_df = _split_csv(files_df, F.expr("if(suffix = 'csv', text, '')"))
    json_edits = F.expr(
        "transform(objects, edit -> struct(map_keys(edit) as names, map_values(edit) as values))"
    )
    reason = F.expr("""case when suffix = 'csv' then null
                when suffix <> 'json' then 'neither a .csv nor a .json file'
                when forall(objects, edit -> edit is not null) then null
                else 'not a valid JSON array of objects' end""")
    edits = F.when(
        F.expr("suffix = 'csv'"), F.transform("records", _pair_with_header)
    ).otherwise(json_edits)
    return files_df.select(
        "file_id",
        HOUSEHOLD,
        "file_name",
        "encoding",
        reason.alias("reason"),
        edits.alias("edits"),
    )


def _to_edit_rows(records_df: DataFrame) -> DataFrame:
    present_fields = [
        F.when(F.array_contains("record.names", header), field)
        for field, header in EDIT_HEADERS.items()
    ]
    return _select_fields(
        records_df,
        EDIT_HEADERS,
        F.coalesce(empty_as_null(_value(HEADERS["txn_id"])), _value("id")).alias(
            "txn_id"
        ),
        F.array_compact(F.array(*present_fields)).alias("present"),
    )


def extract_edit_records(files_df: DataFrame) -> DataFrame:
    """Return one row per edit with its raw field values. ``present`` distinguishes cleared from omitted fields."""
    return _to_edit_rows(_explode_records(files_df.filter("reason is null"), "edits"))


def extract_csv_edit_records(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Like :func:`extract_edit_records`, but for pre-split CSV files."""
    return _to_edit_rows(_with_header_names(files_df, records_df))
