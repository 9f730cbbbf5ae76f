"""Tests for shuffle row counts when lookup tables are too large to broadcast."""

from hashlib import md5

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tallyhouse.jobs import edits
from tallyhouse.jobs.cycle import edit_stage, refresh_stage
from tallyhouse.jobs.edit_rounds import run_edit_round
from tallyhouse.jobs.outputs import Outputs
from tallyhouse.jobs.round_trip import run_file_cycle
from tallyhouse.operators.edits import get_delivered_edits, with_delivery_status
from tallyhouse.operators.keyed import look_up, materialize_grouped
from tallyhouse.operators.merchants.similarity import find_similar_names
from tallyhouse.operators.models.categories import suggest, train_category_model
from tallyhouse.operators.reports.sheets import sum_ledger_sheets
from tallyhouse.operators.reports.wide import to_grids
from tallyhouse.operators.term_join import candidates, index_terms
from tallyhouse.runtime import sizing
from tallyhouse.runtime.scratch import materialize
from tests.support import (
    ack,
    categories,
    edit,
    get_executed_plan,
    page,
    result,
    settings,
    txn,
    make_upload,
    values,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows written by each shuffle."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        elif node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return counts


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Treat every table as large and record the row count of each shuffle triggered by a write."""
    counts = [0]

    def with_shuffle_metrics(write):
        def wrapper(writer, *args, **kwargs):
            counts.extend(get_shuffle_row_counts(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    for method in ("save", "parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            with_shuffle_metrics(getattr(DataFrameWriter, method)),
        )
    with settings(spark, {sizing.SMALL_INPUT_BYTES: 0, BROADCAST_THRESHOLD_KEY: -1}):
        yield counts


def test_category_scoring_does_not_shuffle_every_row_category_pair(spark, shuffles):
    feature_exprs = (
        "concat('shop ', id) as merchant",
        "'pos' as raw_name",
        "'Card' as account",
        "'-5.00' as amount",
    )
    df = materialize(
        spark.range(200).selectExpr(*feature_exprs, "string(id % 50) as filed_as")
    )
    suggestions_df = materialize(suggest(df, materialize(train_category_model(df))))
    assert values(suggestions_df, "suggested_category = filed_as") == [True] * 200
    assert max(shuffles) <= 200 * 10


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_matches_join_without_shuffling_unmatched_rows(
    spark, shuffles, how
):
    df = spark.range(2000).selectExpr(
        "case when id < 60 then 0 when id % 3 > 0 then id end as key", "id"
    )
    lookup_df = spark.range(50).selectExpr("nullif(id % 40, 7) as key", "id as value")
    with settings(spark, {sizing.MAX_GROUP_ROWS: 20}):
        joined_df = materialize(look_up(df, lookup_df, ["key"], how, sparse=True))
    assert values(joined_df, *joined_df.columns) == values(
        df.join(lookup_df, "key", how), *joined_df.columns
    )
    assert max(shuffles) < 200


def test_sparse_lookup_matches_join_keys_of_different_types(spark, shuffles):
    lookup_df = spark.range(20).selectExpr("int(id) as id")
    assert values(
        look_up(spark.range(90), lookup_df, ["id"], "left_semi", sparse=True), "id"
    ) == list(range(20))


def test_delivery_status_supports_full_bigint_range_of_edit_numbers(spark, either_size):
    edit_nos = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**40, 2**63 - 1]
    edits_df = spark.createDataFrame(
        [(edit_no,) for edit_no in edit_nos], "edit_no bigint"
    )
    ack_rows = [
        (i, edit_no, [True, False, None][i % 3])
        for i, edit_no in enumerate(edit_nos[:-1])
    ]
    acks_df = spark.createDataFrame(
        ack_rows * 2, "ack_id bigint, edit_no bigint, ok boolean"
    )
    expected = [(edit_no, 1, bool(ok)) for _, edit_no, ok in ack_rows] + [
        (edit_nos[-1], 0, False)
    ]
    assert (
        values(
            with_delivery_status(edits_df, acks_df), "edit_no", "attempts", "delivered"
        )
        == expected
    )
    assert values(get_delivered_edits(edits_df, acks_df), "edit_no") == edit_nos[:-1:3]


@pytest.fixture
def tables():
    """Return a ledger and a review queue of 1,000 rows each, with a delivered edit for one transaction."""
    rows = [txn(f"t{i}", needs_review="True") for i in range(1000)]
    edit_row = edit("t7", merchant="Cafe", needs_review="False")
    lookups = {
        "delivery_acks": [ack(1)],
        "category_records": categories(Food=["Groceries"]),
    }
    return {
        "ledger_rows": rows,
        "review_queue": rows,
        "edit_rows": [edit_row],
        **lookups,
    }


def test_edit_round_shuffles_only_edited_rows(make_books, tables, shuffles):
    states_df = materialize(
        run_edit_round(make_books(**tables), take_uploads=False).rows
    )
    assert values(states_df, "txn_id", "state", "stored_merchant") == [
        ("t7", "delivered", "Cafe")
    ]
    assert max(shuffles) < 100


def test_substrings_missing_from_term_index_are_not_shuffled(spark, shuffles):
    terms_df = spark.range(5).selectExpr("format_string('café no %04d', id) as term")
    texts_df = spark.range(500).selectExpr(
        "id as _text_no", "format_string('pos debit café no %04d x', id) as _text"
    )
    candidates_df = materialize(
        candidates(texts_df, materialize(index_terms(terms_df)))
    )
    assert values(candidates_df, "_text_no", "term") == [
        (i, f"café no {i:04d}") for i in range(5)
    ]
    assert max(shuffles) < 500


def test_trigrams_are_not_shuffled_for_non_skewed_households(spark, shuffles):
    merchant_expr = "concat(md5(string(id % 199)), if(id = 199, 'x', '')) as merchant"
    ledger_df = materialize(
        spark.range(200).selectExpr("id % 199 % 4 as household_id", merchant_expr)
    )
    pairs_df = materialize(find_similar_names(ledger_df))
    assert values(
        pairs_df, "household_id", "name_b = concat(name_a, 'x')", "rows_a", "rows_b"
    ) == [(0, True, 1, 1)]
    assert max(shuffles) <= 200 * 2


def test_sheet_fan_out_partition_count_scales_with_row_count(spark, as_if_large):
    num_tasks = spark.sparkContext.defaultParallelism + 20
    label_exprs = [
        f"'x' as {name}" for name in ("category", "account", "tags", "group_name")
    ]
    ids_df = spark.range(100 * num_tasks - 1, numPartitions=1)
    base_df = ids_df.selectExpr(
        "1L as household_id", "md5(string(id)) as merchant", *label_exprs, "1 as rows"
    )
    with settings(spark, {sizing.MAX_GROUP_ROWS: 100}):
        sheets_df = sum_ledger_sheets(materialize(base_df), ["rows"])
        assert f"NULLS FIRST, {num_tasks}), REPARTITION_BY_NUM" in get_executed_plan(
            sheets_df
        )
    assert values(sheets_df.filter("is_total"), "rows") == [100 * num_tasks - 1] * 11


def test_to_grids_shuffles_cells_once_and_gives_same_result_under_skew(spark, shuffles):
    row_exprs = (
        "id % 2 as household_id",
        "'g' as grid",
        "id % 5 + 1 as row_pos",
        "string(id % 5) as row_key",
        "'9' as total",
    )
    cell_exprs = "string(id % 7) as col_key", "string(id) as value", "'0' as zero"
    cells_df = materialize(spark.range(1, 41).selectExpr(*row_exprs, *cell_exprs))
    grids_df = materialize(to_grids(cells_df, 3))
    assert sum(shuffles) < 2 * 40
    headers_df = grids_df.filter("household_id = 1 and row_pos = 0")
    assert values(headers_df, "c1", "c2", "c3") == [
        ("0", "1", "2"),
        ("3", "4", "5"),
        ("6", None, None),
    ]
    with settings(spark, {sizing.MAX_GROUP_ROWS: 5}):
        assert values(to_grids(cells_df, 3), *grids_df.columns) == values(
            grids_df, *grids_df.columns
        )


def test_apply_edits_shuffles_only_edited_rows(make_books, tables, shuffles):
    job = edits.apply_edits(make_books(**tables), dry_run=False, update_local=True)
    assert (
        values(job.rows, "merchant", "edit_no")
        == [("Cafe", 1)] + [("Shop", None)] * 999
    )
    assert job.figures["remaining"] == 999
    assert max(shuffles) < 100


def test_resumed_update_shuffles_only_edited_rows(make_books, tables, shuffles):
    books = make_books(**tables)
    edits.replay_edits(books, update_id="stopped", ledger_only=True)
    job = edits.replay_edits(books, update_id="stopped")
    counts_df = job.rows.groupBy("target", "merchant").count()
    assert values(counts_df, *counts_df.columns) == [
        ("ledger", "Cafe", 1),
        ("ledger", "Shop", 999),
        ("queue", "Shop", 999),
    ]
    assert job.figures["complete"]
    assert max(shuffles) < 100


def test_legacy_edits_shuffle_only_edited_queue_rows(make_books, tables, shuffles):
    books = make_books(**tables | {"ledger_rows": []})
    edits.apply_raw_id_edits(books, dry_run=False, update_local=True)
    assert values(books.queue(), "queue_no") == [
        queue_no for queue_no in range(1, 1001) if queue_no != 8
    ]
    assert max(shuffles) < 100


def test_review_cycle_shuffles_only_pulled_and_edited_rows(
    make_books, tables, shuffles
):
    books = make_books(
        **tables, export_pages=[page([result("t3", amount=-20), result("new")])]
    )
    for stage in (refresh_stage, edit_stage):
        with Outputs(books) as writer:
            stage(writer)
    agg_exprs = "count(*)", "sum(double(amount))", "count_if(merchant = 'Cafe')"
    assert values(books.ledger(), *agg_exprs) == [(1001, -10020, 1)]
    assert max(shuffles) < 100


def test_legacy_edits_shuffle_only_edited_ledger_rows(make_books, tables, shuffles):
    job = edits.apply_raw_id_edits(
        make_books(**tables | {"review_queue": []}), dry_run=False, update_local=True
    )
    assert (
        values(job.rows, "merchant", "edit_count")
        == [("Cafe", 1)] + [("Shop", 0)] * 999
    )
    assert max(shuffles) < 100


def test_file_cycle_shuffles_only_loaded_records_from_export(
    make_books, tables, shuffles
):
    upload = make_upload(
        "Transaction ID,Date,Amount,Category,Mine\nu,2026-01-02,-1,Groceries,kept\n",
        household_id=2,
    )
    records_df = run_file_cycle(make_books(**tables, uploaded_files=[upload])).rows
    assert max(get_shuffle_row_counts(records_df)) < 100
    assert values(records_df, "txn_id", "user_columns[0].value") == [("u", "kept")]


@pytest.mark.parametrize("crowd", [1, 60])
def test_grouped_table_lookup_matches_join_and_leaves_no_catalog_entry(
    spark, shuffles, crowd
):
    df = spark.range(2000).selectExpr(
        f"case when id < {crowd} then 0 when id % 3 > 0 then id end as key", "id"
    )
    lookup_df = (
        spark.range(90).selectExpr("nullif(id % 80, 7) as key").groupBy("key").count()
    )
    tables_before = spark.catalog.listTables()
    with settings(spark, {sizing.MAX_GROUP_ROWS: 20}):
        materialized_df = materialize_grouped(lookup_df, ["key"])
        for how in ("left", "inner", "left_semi", "left_anti"):
            joined_df = materialize(
                look_up(df, materialized_df, ["key"], how, sparse=True)
            )
            assert values(joined_df, *joined_df.columns) == values(
                df.join(lookup_df, "key", how), *joined_df.columns
            )
    assert max(shuffles) < 200
    assert spark.catalog.listTables() == tables_before


@pytest.fixture
def many_edits(spark, tables, shuffles):
    """Yield `tables` with 500 delivered edits, 20 of which match a row. Only the lookup tables can be broadcast."""
    txn_ids = [f"t{i}" if i < 20 else md5(b"%d" % i).hexdigest() for i in range(500)]
    edit_rows = [
        edit(txn_id, merchant="Cafe", notes=txn_id, needs_review="False")
        for txn_id in txn_ids
    ]
    with settings(spark, {BROADCAST_THRESHOLD_KEY: 8000}):
        yield tables | {
            "edit_rows": edit_rows,
            "delivery_acks": [ack(edit_no) for edit_no in range(1, 501)],
        }


def test_edits_are_shuffled_once_for_both_ledger_and_queue(
    make_books, many_edits, shuffles
):
    job = edits.apply_edits(make_books(**many_edits), dry_run=False, update_local=True)
    assert values(job.rows, "merchant") == ["Cafe"] * 20 + ["Shop"] * 980
    assert job.figures == {
        "pushed": 500,
        "skipped": 0,
        "failed": 0,
        "added_back": 0,
        "removed": 20,
        "remaining": 980,
    }
    assert [count for count in shuffles if count >= 500] == [500]


def test_legacy_edits_are_shuffled_once_for_both_ledger_and_queue(
    make_books, many_edits, shuffles
):
    job = edits.apply_raw_id_edits(
        make_books(**many_edits), dry_run=False, update_local=True
    )
    assert (
        values(job.rows, "merchant", "edit_count")
        == [("Cafe", 1)] * 20 + [("Shop", 0)] * 980
    )
    assert job.figures == {
        "pushed": 500,
        "matched": 20,
        "removed": 20,
        "remaining": 980,
    }
    assert [count for count in shuffles if count >= 500] == [500]
