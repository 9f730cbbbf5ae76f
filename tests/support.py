"""Test helpers for building small tables, running SQL on them and comparing results."""

import csv
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.runtime import sizing
from tallyhouse.sources.books import SCHEMAS, order_column

Record = Mapping[str, Any]

FIXED_NOW = datetime(2026, 10, 1, 12, tzinfo=UTC)

INTERPRETED_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}
CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}
LARGE_INPUT_CONF = {
    sizing.SMALL_INPUT_BYTES: 0,
    sizing.MAX_GROUP_ROWS: 20,
    sizing.MAX_INLINE_ROWS: 3,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@contextmanager
def settings(spark: SparkSession, changes: Record) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def evaluate_expression(
    spark: SparkSession, texts: Sequence[str | None], expression: Column
) -> list[Any]:
    """Evaluate an expression on a ``text`` column built from ``texts`` and return the results in input order."""
    df = spark.createDataFrame(
        pa.table({"number": range(len(texts)), "text": pa.array(texts, pa.string())})
    )
    with settings(spark, CODEGEN_CONF):
        return [
            value
            for _, value in sorted(
                df.repartition(2).select("number", expression).collect()
            )
        ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows read by each file scan."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            counts.append(node.metrics().apply("numOutputRows").value())
        elif node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        for inputs in (node.children(), node.subqueries()):
            nodes += [inputs.apply(index) for index in range(inputs.size())]
    return counts


class WritePlanRecorder:
    """Record the final plan and file scan row counts in ``writes`` for each write after :meth:`start`."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self._monkeypatch, self.writes = monkeypatch, []

    def start(self) -> None:
        """Patch ``DataFrameWriter`` to also collect each written DataFrame, capturing its plan and scan metrics."""

        def with_recording(write_method):
            def wrapper(writer, *args, **kwargs):
                scan_row_counts = get_scan_row_counts(writer._df)
                self.writes.append((get_executed_plan(writer._df), scan_row_counts))
                write_method(writer, *args, **kwargs)

            return wrapper

        for method in ("save", "parquet", "saveAsTable"):
            self._monkeypatch.setattr(
                DataFrameWriter,
                method,
                with_recording(getattr(DataFrameWriter, method)),
            )


def make_upload(
    content: str | bytes | None,
    kind: str = "ledger",
    name: str = "file.csv",
    **columns: Any,
) -> dict[str, Any]:
    """Build a record for an uploaded file."""
    encoded = content.encode() if isinstance(content, str) else content
    return {"file_kind": kind, "file_name": name, "content": encoded, **columns}


def saved(path: Path, text: str, encoding: str = "utf-8") -> Path:
    """Write a text file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding=encoding)
    return path


def write_table(
    path: Path, table: str, records: Iterable[Record], without: Sequence[str] = ()
) -> None:
    """Write a table as Parquet. By default, rows are numbered sequentially and belong to household 1."""
    rows = [
        {order_column(table): number, "household_id": 1, **record}
        for number, record in enumerate(records, 1)
    ]
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    for extra_column in sorted(
        {name for row in rows for name in row} - {*schema.names, "household_id"}
    ):
        schema = schema.append(pa.field(extra_column, pa.string()))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema).drop_columns(list(without)), path)


def write_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Write every table in ``SCHEMAS`` to a directory. Tables that are not provided are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def txn(txn_id: str | None, **cells: Any) -> dict[str, Any]:
    """Build a ledger or review queue row, using defaults for fields that are not provided."""
    defaults = {
        "account": "Checking",
        "txn_date": "2026-01-15",
        "merchant": "Shop",
        "amount": "-10.00",
        "category": "Groceries",
    }
    return {
        "txn_id": txn_id,
        **defaults,
        "hidden": "False",
        "needs_review": "False",
        **cells,
    }


def edit(
    txn_id: str | None, batch_id: int = 1, household_id: int = 1, **cells: Any
) -> dict[str, Any]:
    """Build an edit record with only the given fields marked as present."""
    metadata = {
        "household_id": household_id,
        "batch_id": batch_id,
        "submitted_at": FIXED_NOW,
    }
    return {"txn_id": txn_id, **metadata, "present": list(cells), **cells}


def ack(edit_no: int, ok: bool | None = True, seconds: float = 1) -> dict[str, Any]:
    """Build the service's acknowledgement of an edit, timestamped ``seconds`` after submission."""
    return {
        "edit_no": edit_no,
        "ok": ok,
        "acked_at": FIXED_NOW + timedelta(seconds=seconds),
    }


def result(txn_id: str | None, **fields: Any) -> dict[str, Any]:
    """Build a nested transaction in the service's response format."""
    nested = {
        "merchant": {"name": "Shop"},
        "category": {"name": "Groceries"},
        "account": {"displayName": "Checking"},
    }
    return {
        "id": txn_id,
        "date": "2026-01-15",
        "amount": -10,
        "needsReview": True,
        **nested,
        **fields,
    }


def page(
    results: Sequence[Record] | str | None,
    pull_kind: str = "unreviewed",
    **columns: Any,
) -> dict[str, Any]:
    """Build an export page record from a list of results or a raw response body."""
    is_raw_body = results is None or isinstance(results, str)
    body = (
        results
        if is_raw_body
        else json.dumps(
            {"allTransactions": {"totalCount": len(results), "results": results}}
        )
    )
    return {
        "run_id": 1,
        "pull_kind": pull_kind,
        "page_offset": 0,
        "fetched_at": FIXED_NOW,
        "body": body,
        **columns,
    }


def categories(**groups: Sequence[str]) -> list[dict[str, Any]]:
    """Build category records from category names keyed by group."""
    return [
        {
            "category_id": f"c-{name}",
            "category_name": name,
            "category_group": {"id": f"g-{group}", "name": group},
        }
        for group, names in groups.items()
        for name in names
    ]


def tags(*names: str) -> list[dict[str, Any]]:
    """Build a tag record for each name."""
    return [{"tag_id": f"t-{name}", "tag_name": name} for name in names]


def terms(**term_lists: Sequence[str | None]) -> list[dict[str, Any]]:
    """Build ``term_lines`` records from lines keyed by list name."""
    return [
        {"list_name": name, "line_text": line}
        for name, lines in term_lists.items()
        for line in lines
    ]


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect the given columns as sorted tuples, or as scalars if only one column is selected."""
    rows = [tuple(row) for row in df.selectExpr(*columns).collect()]
    return [row if len(columns) > 1 else row[0] for row in sorted(rows, key=_sort_key)]


def read_text(folder: str) -> str:
    """Concatenate the part files in a Spark output directory, in filename order."""
    return "".join(
        path.read_text()
        for path in sorted(Path(folder.removeprefix("file:")).glob("part-*"))
    )


def read_json(folder: str) -> list[Any]:
    """Read the JSON Lines records from a Spark output directory, in order."""
    return [json.loads(line) for line in read_text(folder).split("\n") if line]


def read_csv(folder: str) -> list[dict[str, str]]:
    """Read the CSV records from a Spark output directory, in order, as a non-Spark consumer would."""
    records = []
    for path in sorted(Path(folder.removeprefix("file:")).rglob("part-*")):
        with path.open(newline="") as file:
            records += csv.DictReader(file)
    return records


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(sql))


def _sort_key(row: Sequence[Any]) -> tuple:
    return tuple((value is None, 0 if value is None else value) for value in row)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    names = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    actual_rows, expected_rows = (
        sorted(zip(*(table[name].to_pylist() for name in names)), key=_sort_key)
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        differences = {
            name: pair
            for name, *pair in zip(names, left, right)
            if not _values_match(*pair)
        }
        assert not differences, f"{differences} in {dict(zip(names, left))}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def user_column_sql(header: str) -> str:
    """Return a SQL expression for the value of the last user column whose header exactly matches ``header``."""
    return f"try_element_at(filter(user_columns, own -> own.header = '{header}'), -1).value"
