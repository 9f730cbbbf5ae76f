"""Readers for the CSV, JSON and text files in a household's folder.

Each reader takes a :class:`FileSource` and returns a DataFrame with the schema of its target table, plus the ordering
columns ``file_id`` and ``record_no``. CSV files may be of any size. Other files are read whole, by one task each.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import MissingColumnsError, SetupError
from tallyhouse.functions.literals import collection_literal
from tallyhouse.functions.text import trim_to_null, match_key
from tallyhouse.functions.user_columns import USER_COLUMNS
from tallyhouse.operators.cleaning import evaluate_once
from tallyhouse.operators.keyed import look_up
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import LEDGER_FIELDS, HOUSEHOLD, HOUSEHOLD_HEADERS, LEGACY_FORMAT
from tallyhouse.sources import uploads
from tallyhouse.sources.csv_blocks import split_csv_files
from tallyhouse.sources.formats import ACCOUNT_HEADERS, CATEGORY_GROUP_HEADERS

FILE_ORDER = ("file_id", "record_no")

# Leading columns of the library's own exports. They record row lineage and are reassigned on load.
_EXPORT_KEY_COLUMNS = (
    ("row_no", HOUSEHOLD),
    ("queue_no", HOUSEHOLD),
    (HOUSEHOLD, "page_id", "result_no"),
    (HOUSEHOLD, "pos", "run_no", "source_no"),
    (HOUSEHOLD, "row_no", "Matched Patterns"),
)

_CSV_NAME = r"(?i)\.csv\z"
_OTHER_NAME = r"(?i)(?<!\.csv)\z"
_JSON_NAME = r"(?i)\.json\z"
_NOT_JSON_NAME = r"(?i)(?<!\.json)\z"


class FileSource:
    """A set of input files specified by file paths, directories or globs.

    Files are assigned to ``household_id`` if given; otherwise the ID is parsed from each file's parent directory name.
    """

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], household_id: int | None = None
    ):
        self._spark = spark
        self._paths = [str(path) for path in paths]
        self._household_id = household_id

    def _scan(self, file_format: str, name_pattern: str = "") -> DataFrame:
        df = self._spark.read.load(self._paths, file_format, lineSep="\n")
        return (
            df.filter(F.col("_metadata.file_name").rlike(name_pattern))
            if name_pattern
            else df
        )

    @cached_property
    def listing(self) -> DataFrame:
        """One row of metadata per file, numbered in path order. File contents are not read."""
        path_household_id = F.regexp_extract(
            "path", r"/(?:household_id=)?([0-9]+)/[^/]*\z", 1
        ).try_cast("bigint")
        files_df = self._scan("binaryFile").select(
            "path",
            F.col("_metadata.file_path").alias("uri"),
            "length",
            F.coalesce(F.lit(self._household_id), path_household_id).alias(HOUSEHOLD),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("modificationTime").alias("modified_at"),
        )
        return materialize(
            with_row_number(materialize(files_df), [], ["path"], "file_id")
        )

    def whole(self, name_pattern: str = "") -> DataFrame:
        """Return the listing with each file's ``content``, optionally filtered by a file name regex."""
        contents_df = self._scan("binaryFile", name_pattern).selectExpr(
            "_metadata.file_path as uri", "content"
        )
        return contents_df.join(self.listing, "uri")

    def split(self, name_pattern: str = "") -> tuple[DataFrame, DataFrame]:
        """Return the listing with each CSV file's ``encoding`` and ``header``, and the data records.

        The records are not materialized, so they should be consumed only once.
        """
        records_df = split_csv_files(self._scan("text", name_pattern), self.listing)
        files_df = self.listing.filter(F.col("file_name").rlike(name_pattern))
        headers_df = files_df.join(
            records_df.filter("record_no = 0"), "file_id", "left"
        )
        header = F.coalesce(
            uploads.split_csv_fields(F.col("record")),
            collection_literal([], "array<string>"),
        )
        files_df = materialize(
            headers_df.select(*files_df.columns, "encoding", header.alias("header"))
        )
        return files_df, records_df.filter("record_no > 0").drop("encoding")


def _with_column_positions(
    df: DataFrame, positions: Mapping[str, Column], skip_count: Column | None = None
) -> DataFrame:
    """Add column positions to parsed ledger files, excluding them and the first ``skip_count`` columns from user columns."""
    df = df.withColumn(
        "places",
        F.struct("places.*", *(pos.alias(name) for name, pos in positions.items())),
    )
    unmapped = F.array_except(
        "extra_places", F.array(*[f"places.{name}" for name in positions])
    )
    return df.withColumn(
        "extra_places",
        (
            unmapped
            if skip_count is None
            else F.filter(unmapped, lambda pos: pos > skip_count)
        ),
    )


def open_ledgers(files: FileSource) -> tuple[DataFrame, DataFrame]:
    """Parse ledger or queue CSV files of any encoding and column layout.

    Returns the file metadata and the records of the files that have all required columns. If a file is not assigned to
    a household, each record's household ID is read from a column.
    """
    files_df, records_df = files.split()
    parsed_df = uploads.parse_ledger_files(
        files_df.withColumn("file_kind", F.lit("ledger"))
    )
    parsed_df = evaluate_once(
        parsed_df, names=F.transform("header", lambda name: match_key(name))
    )
    household_pos = F.when(
        F.isnull(HOUSEHOLD), uploads.find_column_position("names", *HOUSEHOLD_HEADERS)
    )
    key_counts = [
        F.when(F.slice("header", 1, len(cols)) == F.lit(list(cols)), len(cols))
        for cols in _EXPORT_KEY_COLUMNS
    ]
    parsed_df = materialize(
        _with_column_positions(
            parsed_df, {"owner": household_pos}, F.coalesce(*key_counts, F.lit(0))
        )
    )
    household = F.coalesce(HOUSEHOLD, trim_to_null("owner").try_cast("bigint"))
    return parsed_df, uploads.extract_valid_ledger_records(
        parsed_df, records_df
    ).withColumn(HOUSEHOLD, household).drop("owner")


def ledger_rows(files: FileSource) -> DataFrame:
    """Return the records from :func:`open_ledgers`, raising if any file is missing a required column."""
    parsed_df, records_df = open_ledgers(files)
    if (
        invalid_file := parsed_df.filter("missing_required <> ''")
        .select("path", "missing_required")
        .first()
    ):
        raise MissingColumnsError(
            invalid_file.path, invalid_file.missing_required.split(",")
        )
    return records_df


def read_export(
    spark: SparkSession, location: str, leading_cols: Sequence[str]
) -> DataFrame:
    """Read exported rows as strings: ``leading_cols``, the ledger fields, and each file's user columns.

    A leading column or ledger field that is missing from any file is dropped. Empty values are null unless quoted.
    """
    files_df, records_df = FileSource(spark, [location]).split()
    leading_positions = {
        name: F.nullif(F.array_position("header", name), F.lit(0)).cast("int")
        for name in leading_cols
    }
    parsed_df = uploads.parse_ledger_files(
        files_df.withColumn("file_kind", F.lit("ledger"))
    )
    parsed_df = materialize(_with_column_positions(parsed_df, leading_positions))
    missing_exprs = [
        F.bool_or(F.isnull(f"places.{name}")).alias(name)
        for name in (*leading_cols, *LEDGER_FIELDS)
    ]
    is_missing = (
        parsed_df.agg(
            *missing_exprs, F.bool_and(F.size("extra_places") == 0).alias(USER_COLUMNS)
        )
        .first()
        .asDict()
    )
    df = uploads.extract_all_ledger_records(
        parsed_df, materialize(records_df), keep_empty=True
    )
    return df.select(*[name for name in is_missing if not is_missing[name]])


def _with_submitted_at(edits_df: DataFrame, files: FileSource) -> DataFrame:
    return look_up(
        edits_df,
        files.listing.selectExpr("file_id", "modified_at as submitted_at"),
        ["file_id"],
    )


def edit_rows(files: FileSource) -> DataFrame:
    """Read CSV and JSON edit files, using each file's modification time as ``submitted_at``."""
    parsed_df = materialize(
        uploads.parse_edit_files(
            files.whole(_OTHER_NAME).withColumn("file_kind", F.lit("edits"))
        )
    )
    if (
        invalid_file := parsed_df.filter("reason is not null")
        .select("file_name", "reason")
        .first()
    ):
        raise SetupError(f"{invalid_file.file_name} is {invalid_file.reason}")
    edits_df = uploads.extract_csv_edit_records(*files.split(_CSV_NAME)).unionByName(
        uploads.extract_edit_records(parsed_df)
    )
    return _with_submitted_at(edits_df, files)


def older_edit_rows(files: FileSource) -> DataFrame:
    """Read legacy CSV edit files in either header style, raising if any file is missing the ID or review column."""
    if non_csv_file := files.listing.filter(
        F.col("file_name").rlike(_OTHER_NAME)
    ).first():
        raise SetupError(f"{non_csv_file.file_name} is not a .csv file")
    files_df, records_df = files.split()
    parsed_df = materialize(uploads.parse_legacy_edit_files(files_df))
    if (
        invalid_file := parsed_df.filter("problem is not null")
        .select("path", "places")
        .first()
    ):
        missing_cols = [
            name for name in ("txn_id", "needs_review") if not invalid_file.places[name]
        ]
        raise MissingColumnsError(invalid_file.path, missing_cols)
    edits_df = (
        uploads.extract_legacy_edit_records(parsed_df, records_df)
        .drop("to_push")
        .withColumn(LEGACY_FORMAT, F.lit(True))
    )
    return _with_submitted_at(edits_df, files)


def export_pages(files: FileSource, pull_kind: str, run_id: int) -> DataFrame:
    """Read the saved API responses of one pull, one page per file. The last number in a file name is the page offset."""
    offset = F.regexp_extract("file_name", r"([0-9]+)[^0-9]*\z", 1).try_cast("bigint")
    return uploads.decode_files(files.whole()).select(
        "file_id",
        F.lit(1).alias("record_no"),
        HOUSEHOLD,
        F.lit(run_id).alias("run_id"),
        F.lit(pull_kind).alias("pull_kind"),
        F.coalesce(offset, F.lit(0)).alias("page_offset"),
        F.col("modified_at").alias("fetched_at"),
        F.col("text").alias("body"),
    )


def term_lines(files: FileSource, list_name: str | None = None) -> DataFrame:
    """Read term files, one term per line. ``list_name`` defaults to each file's name up to the first dot."""
    list_name_col = (
        F.lit(list_name) if list_name else F.substring_index("file_name", ".", 1)
    )
    lines = F.posexplode(F.split("text", r"\r\n|\r|\n")).alias("record_no", "line_text")
    return uploads.decode_files(files.whole()).select(
        "file_id", list_name_col.alias("list_name"), lines
    )


def id_requests(files: FileSource) -> DataFrame:
    """Read text files that list transaction IDs, one row per file."""
    return uploads.decode_files(files.whole()).selectExpr(
        "file_id", "1 as record_no", HOUSEHOLD, "text as id_list"
    )


def parse_name_id_entries(df: DataFrame) -> DataFrame:
    """Explode the name-to-ID JSON objects in the ``text`` column, trimming entries and dropping blank ones."""
    entries = F.posexplode(
        F.from_json("text", "map<string,string>", {"mode": "FAILFAST"})
    )
    exploded_df = df.select(
        "*", entries.alias("record_no", "entry_name", "entry_id")
    ).drop("text")
    entry_cols = ["entry_name", "entry_id"]
    return exploded_df.withColumns(
        {name: trim_to_null(name) for name in entry_cols}
    ).dropna(subset=entry_cols)


def read_name_id_map(spark: SparkSession, location: str) -> DataFrame:
    """Read a published JSON map as a lookup table of ``entry_name`` and ``entry_id``."""
    return parse_name_id_entries(
        spark.read.text(location, wholetext=True).toDF("text")
    ).drop("record_no")


def _read_name_id_records(
    files: FileSource, entity: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read category or tag records from JSON maps and from CSV files with the given headers."""
    json_df = parse_name_id_entries(uploads.decode_files(files.whole(_JSON_NAME)))
    json_df = json_df.selectExpr(
        *FILE_ORDER, f"entry_name as {entity}_name", f"entry_id as {entity}_id"
    )
    csv_df = uploads.extract_csv_columns(*files.split(_NOT_JSON_NAME), headers).drop(
        HOUSEHOLD
    )
    return csv_df.unionByName(json_df, allowMissingColumns=True)


def tag_records(files: FileSource) -> DataFrame:
    """Read tag mappings from JSON or CSV files."""
    return _read_name_id_records(
        files, "tag", {"tag_name": "Tag Name", "tag_id": "Tag ID"}
    )


def category_records(files: FileSource) -> DataFrame:
    """Read category-to-group CSV files, or JSON category maps without groups."""
    records_df = _read_name_id_records(files, "category", CATEGORY_GROUP_HEADERS)
    return records_df.withColumn(
        "category_group", F.struct("group_id", "group_name")
    ).drop("group_id", "group_name")


def account_records(files: FileSource) -> DataFrame:
    """Read account CSV files into the nested schema returned by the finance service."""
    nested_cols = {
        "display_name": F.col("account"),
        "account_type": F.struct("type_key", "account_type", "group_key"),
        "subtype": F.struct("subtype_key", "account_subtype"),
        "institution": F.struct("institution"),
    }
    flat_cols = (
        "account",
        "account_group",
        "group_key",
        "type_key",
        "account_subtype",
        "subtype_key",
    )
    return (
        uploads.extract_csv_columns(*files.split(), ACCOUNT_HEADERS)
        .withColumns(nested_cols)
        .drop(*flat_cols)
    )
