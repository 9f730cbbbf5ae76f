"""Tests for versioned tables, scratch storage and table access through Books."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse import Books, MissingColumnsError, SetupError
from tallyhouse.functions.user_columns import get_optional_cell
from tallyhouse.operators.cleaning import conform_schema
from tallyhouse.operators.reports.totals import group_net_by_year
from tallyhouse.runtime.scratch import materialize, scratch_scope, get_shared_dir
from tallyhouse.runtime.sizing import input_bytes, is_small
from tallyhouse.sources.books import CATEGORIES, LEDGER, PAGES
from tallyhouse.sources.pages import parse_pages
from tallyhouse.sources.stored import VersionedTable
from tests.support import get_executed_plan, page, settings, txn, values


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), keys=["key"])


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value int")


def test_table_can_be_overwritten_from_its_own_data(table, pairs):
    assert table.read() is None
    table.replace(pairs(("a", 1)))
    table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert values(table.read(), "value") == [2]


def test_failed_write_leaves_table_unchanged(table, pairs):
    table.replace(pairs(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            pairs(("a", 5), ("b", 0)).withColumn("value", F.expr("10 div value")),
            "second",
        )
    assert values(table.read(), "value") == [1]
    table.replace(pairs(("a", 3)), "second")
    assert values(table.read(), "value") == [3]


def test_version_without_success_marker_is_ignored(table, pairs):
    table.replace(pairs(("a", 1)))
    Path(table.replace(pairs(("a", 2))), "_SUCCESS").unlink()
    assert values(table.read(), "value") == [1]


def test_read_applies_latest_patch_per_key(table, pairs):
    initial_df = pairs(("a", 1), ("a", 2), ("b", 3))
    table.patch(pairs(("a", 4), ("c", 5)), "one")
    table.patch(pairs(("c", 6), ("c", 7)), "two")
    assert values(table.read(initial_df), "value") == [3, 4, 6, 7]
    assert values(table.read(initial_df, before="two"), "value") == [3, 4, 5]
    table.fold()
    table.patch(pairs(("b", 8)))
    assert [version.kind for version in table.current()] == ["folded", "patch"]
    assert values(table.read(initial_df), "value") == [4, 6, 7, 8]
    table.replace(pairs(("z", 0)))
    assert values(table.read(initial_df), "value") == [0]


def test_labelled_write_is_idempotent(spark, tmp_path, pairs):
    log_table = VersionedTable(spark, str(tmp_path / "log"))
    for label in ("batch-1", "batch-1", "batch-11"):
        log_table.patch(pairs(("a", 1)), label)
    assert log_table.read().count() == 2


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_path.exists() and scoped_path.is_relative_to(
            get_shared_dir(spark)
        )
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


def test_cluster_never_falls_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_input_of_unknown_size_is_not_small(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id int"
    )
    assert not is_small(unknown_size_df)
    assert is_small(materialize(unknown_size_df))


def test_highly_compressed_table_is_not_small(spark):
    repetitive_df = materialize(
        spark.range(2_000_000).selectExpr("'the same in every row' as text")
    )
    assert input_bytes(repetitive_df) < 100_000 and not is_small(repetitive_df)


def test_conform_schema_normalizes_headers_and_keeps_extra_columns(spark):
    df = spark.createDataFrame(
        [("x", "t1", 5, "Food", "r")],
        ["id", " transaction ID ", "AMOUNT", "Group Name", "Receipt no."],
    )
    conformed_df = conform_schema(df, ["txn_id", "amount"])
    result_df = conformed_df.withColumn(
        "group", get_optional_cell(conformed_df, "group_name")
    )
    extras = [(1, "id", "x"), (4, "Group Name", "Food"), (5, "Receipt no.", "r")]
    assert values(result_df, "txn_id", "amount", "group", "notes", "user_columns") == [
        ("t1", "5", "Food", None, extras)
    ]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        conform_schema(
            spark.createDataFrame([("t1",)], ["Transaction ID"]),
            ["txn_id", "txn_date", "amount"],
        )
    assert exc_info.value.columns == ("txn_date", "amount")


def test_missing_table_raises_unless_optional(spark, tmp_path):
    books = Books(spark, str(tmp_path))
    assert books.ledger(optional=True).count() == 0
    with pytest.raises(SetupError, match=LEDGER):
        books.ledger()


def test_sandbox_reads_parent_tables_without_modifying_them(spark, make_books):
    books = make_books(ledger_rows=[txn("a"), txn("b"), txn("c")])
    books.stored(LEDGER).replace(books.ledger().filter("txn_id <> 'a'"))
    sandbox = Books(spark, books)
    sandbox.stored(LEDGER).replace(sandbox.ledger().filter("txn_id <> 'b'"))
    assert values(sandbox.ledger(), "txn_id") == ["c"]
    assert values(books.ledger(), "txn_id") == ["b", "c"]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, make_books):
    books = make_books(ledger_rows=[txn("a")], export_pages=[page([])])
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        report_plan = get_executed_plan(
            group_net_by_year(
                books.ledger(), books.read(CATEGORIES), include_unmapped=True
            )
        )
        pages_plan = get_executed_plan(parse_pages(books.read(PAGES), "full"))
    assert (
        "ReadSchema: struct<household_id:bigint,txn_date:string,amount:string,category:string>"
        in report_plan
    )
    assert "EqualTo(pull_kind,full)" in pages_plan
