"""Access to the input tables and stored outputs of jobs."""

from collections.abc import Mapping, Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import SetupError
from tallyhouse.functions.literals import null
from tallyhouse.operators.cleaning import (
    standardize_columns,
    conform_schema,
    require_columns,
    get_stream_state_columns,
)
from tallyhouse.runtime import filesystem
from tallyhouse.runtime.scratch import new_scratch_dir
from tallyhouse.runtime.sizing import MAX_INLINE_ROWS, limit, repartition_small_table
from tallyhouse.schema import LEDGER_FIELDS, EDITABLE_FIELDS, HOUSEHOLD, MONEY_TYPE
from tallyhouse.sources.files import read_export
from tallyhouse.sources.formats import is_partitioned_by_layout
from tallyhouse.sources.stored import (
    Buckets,
    LoadedVersions,
    VersionedTable,
    without_notes,
)
from tallyhouse.sources.terms import (
    MAX_TERM_LINES,
    TermLine,
    Terms,
    load_term_lists,
    parse_term_lines,
    without_comments,
)

LEDGER = "ledger_rows"
QUEUE = "review_queue"
PAGES = "export_pages"
EDITS = "edit_rows"
ACKS = "delivery_acks"
ID_REQUESTS = "id_requests"
UPLOADS = "uploaded_files"
ACCOUNTS = "account_records"
ACCOUNT_TYPES = "account_type_options"
CATEGORIES = "category_records"
TAGS = "tag_records"
TERMS = "term_lines"

# Archive table for the ledger rows removed by compaction.
SUPERSEDED = "superseded_rows"

EDIT_TEXT_COLUMNS = ("txn_id", *EDITABLE_FIELDS, "category_id")

_ACCOUNT_TYPE = "account_type struct<name:string,display:string,group_key:string>"


def _text(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


# The first column of each table defines its row order: "first" and "last" always refer to it.
SCHEMAS = {
    LEDGER: f"row_no bigint, household_id bigint, {_text(LEDGER_FIELDS)}",
    QUEUE: f"queue_no bigint, household_id bigint, {_text(LEDGER_FIELDS)}",
    PAGES: (
        "page_id bigint, household_id bigint, run_id bigint, pull_kind string, page_offset bigint, "
        "fetched_at timestamp, body string"
    ),
    EDITS: (
        "edit_no bigint, household_id bigint, batch_id bigint, submitted_at timestamp, present array<string>, "
        + _text(EDIT_TEXT_COLUMNS)
    ),
    ACKS: "ack_id bigint, edit_no bigint, acked_at timestamp, ok boolean, error_text string",
    ID_REQUESTS: "request_no bigint, household_id bigint, id_list string",
    UPLOADS: "file_id bigint, household_id bigint, file_kind string, file_name string, content binary",
    ACCOUNTS: (
        f"record_no bigint, household_id bigint, account_id string, display_name string, {_ACCOUNT_TYPE}, "
        "subtype struct<name:string,display:string>, institution struct<name:string>, "
        f"current_balance {MONEY_TYPE}, display_balance {MONEY_TYPE}, is_asset boolean, include_in_net_worth boolean, "
        "include_balance_in_net_worth boolean, hide_from_list boolean, hide_transactions_from_reports boolean, "
        "is_manual boolean, sync_disabled boolean, deactivated_at string, transactions_count bigint, "
        "holdings_count bigint"
    ),
    ACCOUNT_TYPES: f"option_no bigint, {_ACCOUNT_TYPE}",
    CATEGORIES: (
        "category_no bigint, category_id string, category_name string, category_group struct<id:string,name:string>"
    ),
    TAGS: "tag_no bigint, tag_id string, tag_name string",
    TERMS: "line_no bigint, list_name string, line_text string",
}

# Users add and remove columns in these tables, so their schema is inferred from the files and validated.
_HAND_EDITED_TABLES = (LEDGER, QUEUE, EDITS)

# The ledger is patched per row, and the queue per household.
_PATCH_KEYS = {LEDGER: ["row_no"], SUPERSEDED: ["row_no"], QUEUE: [HOUSEHOLD]}


def order_column(table: str) -> str:
    """Return the name of the column that defines a table's row order."""
    return SCHEMAS[table].split()[0]


def _is_csv(spark: SparkSession, location: str) -> bool:
    if location.endswith(".parquet"):
        return False
    names = filesystem.list_names(spark, location)
    return any(
        name.lower().endswith(".csv") for name in names
    ) or is_partitioned_by_layout(spark, location)


class Books:
    """Catalog of the input tables in ``source`` and the job outputs in ``home``.

    A table is read from ``<source>/<table>.parquet``, or from its entry in ``locations``, where the ledger and the
    queue may also be CSV exports. Passing another ``Books`` as the source creates a sandbox over its current state.

    Inputs are never modified: a job that updates the ledger or the queue writes the new state to ``home``, and
    later jobs with the same ``home`` continue from that state. Without a ``home``, outputs go to scratch storage and
    last for the lifetime of the Spark application.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: "Source",
        home: str | None = None,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.source = source
        self._home = home
        self._buckets: Buckets | None = None
        self._locations = dict(locations or {})
        self._inputs: dict[str, DataFrame | None] = {}
        self._opened: dict[tuple[str, str], LoadedVersions] = {}
        if unknown_tables := sorted(set(self._locations) - set(SCHEMAS)):
            raise SetupError(
                f"unknown tables {unknown_tables}; choose from {list(SCHEMAS)}"
            )

    @property
    def home(self) -> str:
        """The output directory."""
        self._home = self._home or new_scratch_dir(self.spark)
        return str(self._home)

    def stored(
        self, name: str, file_format: str = "parquet", keys: Sequence[str] = ()
    ) -> VersionedTable:
        """Return a handle to a versioned table or report in ``home``."""
        keys = keys or _PATCH_KEYS.get(name, ())
        loaded_versions = self._opened.setdefault((name, file_format), {})
        return VersionedTable(
            self.spark,
            f"{self.home}/{name}",
            file_format,
            keys,
            self._buckets,
            loaded_versions,
        )

    def by_bucket(self, buckets: Buckets | None) -> "Books":
        """Return a view that buckets stored tables by household and reads only selected buckets. None disables both."""
        view = copy(self)
        view._home, view._buckets = self.home, buckets
        return view

    def _input(self, table: str) -> DataFrame | None:
        if isinstance(self.source, Books) and table not in self._locations:
            return self.source.find(table)
        location = str(self._locations.get(table) or f"{self.source}/{table}.parquet")
        if not filesystem.exists(self.spark, location):
            return None
        key_columns = [order_column(table), HOUSEHOLD]
        if table in (LEDGER, QUEUE) and _is_csv(self.spark, location):
            df = read_export(self.spark, location, key_columns)
            return df.withColumns(
                {
                    name: F.col(name).cast("bigint")
                    for name in key_columns
                    if name in df.columns
                }
            )
        reader = (
            self.spark.read
            if table in _HAND_EDITED_TABLES
            else self.spark.read.schema(SCHEMAS[table])
        )
        raw_df = reader.parquet(location)
        df = without_notes(raw_df)
        if table in (LEDGER, QUEUE):
            # Only versions written by a stream, identified by their metadata columns, have stream state columns.
            # Any other extra columns are user-defined.
            df = standardize_columns(
                df,
                (
                    key_columns
                    if df is raw_df
                    else [*key_columns, *get_stream_state_columns(df)]
                ),
            )
        return (
            repartition_small_table(df, order_column(table))
            if order_column(table) in df.columns
            else df
        )

    def find(self, table: str, before: str | None = None) -> DataFrame | None:
        """Return a table's current version, or the version ``before`` a labelled write; None if it does not exist."""
        # Reload lookup tables on every call, so that long-running streams pick up changes.
        if table not in _HAND_EDITED_TABLES or self._inputs.get(table) is None:
            self._inputs[table] = self._input(table)
        return (
            self.stored(table).read(self._inputs[table], before)
            if self._home
            else self._inputs[table]
        )

    def read(
        self, table: str, *, optional: bool = False, before: str | None = None
    ) -> DataFrame:
        """Like :meth:`find`, but a missing table raises ``SetupError``, or is returned empty if ``optional``."""
        if (df := self.find(table, before)) is not None:
            return df
        if optional:
            return (
                self.spark.range(0)
                .select(null(f"struct<{SCHEMAS[table]}>").alias("row"))
                .select("row.*")
            )
        raise SetupError(f"the books have no {table} table")

    def _conformed(
        self, table: str, required: Sequence[str], optional: bool, before: str | None
    ) -> DataFrame:
        df = self.read(table, optional=optional, before=before)
        return conform_schema(
            df,
            [order_column(table), HOUSEHOLD, *required],
            table,
            get_stream_state_columns(df),
        )

    def ledger(
        self,
        required: Sequence[str] = (),
        *,
        optional: bool = False,
        before: str | None = None,
    ) -> DataFrame:
        """Read the ledger with all eleven fields. Raise an error if a ``required`` column is missing."""
        return self._conformed(LEDGER, required, optional, before)

    def indexed_ledger(
        self, *, optional: bool = False, before: str | None = None
    ) -> DataFrame:
        """Read the ledger for jobs keyed by transaction id, keeping its index columns if it is stored indexed."""
        indexed_df = self.stored(LEDGER).read_indexed(before) if self._home else None
        return (
            self.ledger(["txn_id"], optional=optional, before=before)
            if indexed_df is None
            else indexed_df
        )

    def queue(
        self,
        required: Sequence[str] = (),
        *,
        optional: bool = False,
        before: str | None = None,
    ) -> DataFrame:
        """Read the review queue, like :meth:`ledger`, dropping the null-``queue_no`` tombstones of emptied queues."""
        return self._conformed(QUEUE, required, optional, before).filter(
            "queue_no is not null"
        )

    def edits(
        self, required: Sequence[str] = ("txn_id",), *, optional: bool = False
    ) -> DataFrame:
        """Read the edits, filling missing string columns with null unless they are ``required``."""
        df = self.read(EDITS, optional=optional)
        require_columns(df, ["edit_no", HOUSEHOLD, "present", *required], EDITS)
        missing_columns = {
            name: null("string") for name in EDIT_TEXT_COLUMNS if name not in df.columns
        }
        return df.withColumns(missing_columns) if missing_columns else df

    @cached_property
    def _short_term_lists(self) -> dict[str, list[TermLine]] | None:
        lines_df = self.read(TERMS, optional=True)
        return load_term_lists(lines_df, limit(lines_df, MAX_INLINE_ROWS))

    def _listed(self, list_name: str) -> DataFrame:
        return self.read(TERMS, optional=True).filter(F.col("list_name") == list_name)

    def search_terms(self, list_name: str, *, comments: bool = True) -> Terms:
        """Return a term list of any length: collected by :meth:`terms` if it is short, otherwise as a table."""
        if self._short_term_lists is None:
            lines_df = self._listed(list_name)
            if lines_df.count() > limit(lines_df, MAX_INLINE_ROWS):
                return parse_term_lines(lines_df, comments=comments)
        return self.terms(list_name, comments=comments)

    def term_lines(self, list_name: str, *, comments: bool = True) -> list[TermLine]:
        """Return the lines of a term list. If ``comments`` is true, lines that start with ``#`` are skipped."""
        term_lists = self._short_term_lists or load_term_lists(
            self._listed(list_name), MAX_TERM_LINES
        )
        if term_lists is None:
            raise SetupError(
                f"the term list {list_name} has more than {MAX_TERM_LINES} lines"
            )
        lines = term_lists.get(list_name, [])
        return without_comments(lines) if comments else lines

    def terms(self, list_name: str, *, comments: bool = True) -> list[str]:
        """Return the terms of a list in order, including duplicates."""
        return [line.text for line in self.term_lines(list_name, comments=comments)]


Source = str | Books
