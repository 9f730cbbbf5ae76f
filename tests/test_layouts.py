"""Bucketing the ledger by transaction or partitioning it by year gives the same results with less shuffle or I/O."""

import re
from collections import Counter

import pytest

from tallyhouse import Books
from tallyhouse.jobs import edits, exports, reports, review, upkeep
from tallyhouse.operators import merges
from tallyhouse.operators.edits import get_latest_edits
from tallyhouse.runtime.sizing import MAX_INLINE_ROWS
from tallyhouse.schema import LEDGER_FIELDS
from tallyhouse.sources.books import LEDGER
from tests.support import (
    LARGE_INPUT_CONF,
    ack,
    categories,
    edit,
    get_executed_plan,
    page,
    read_csv,
    result,
    settings,
    txn,
    user_column_sql,
    values,
)

NO_BROADCAST_CONF = LARGE_INPUT_CONF | {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MAX_INLINE_ROWS: 100,
}


def shuffles_the_ledger(plan):
    """Return whether the plan has an Exchange between a bucketed scan and its downstream join or aggregate."""
    lines = [(len(re.match(r"[ :+-]*", line)[0]), line) for line in plan.splitlines()]
    scan_indices = [
        index for index, (_, line) in enumerate(lines) if "Bucketed: true" in line
    ]
    assert scan_indices
    for index in scan_indices:
        depth = lines[index][0]
        for indent, line in reversed(lines[:index]):
            if indent < depth:
                depth = indent
                if "Exchange" in line:
                    return True
                if re.search(r"SortMergeJoin|HashAggregate.*functions=\[count", line):
                    break
    return False


@pytest.fixture
def books(make_books):
    txn_ids = [*(f"t{i % 90}" for i in range(100)), *[" hot"] * 100, *[None] * 100]
    return make_books(
        ledger_rows=[txn(txn_id, Receipt=str(i)) for i, txn_id in enumerate(txn_ids)],
        edit_rows=[
            edit(txn_id, notes="edited") for txn_id in ("t1", "t50", "hot", "unknown")
        ],
        delivery_acks=[ack(edit_no) for edit_no in range(1, 5)],
        export_pages=[
            page([result("t2", amount=-1), result("hot", amount=-1), result("new")])
        ],
        id_requests=[{"id_list": "hot, new t3 unknown"}],
    )


def test_skewed_and_null_ids_are_distributed_across_buckets(spark, books):
    with settings(spark, NO_BROADCAST_CONF):
        output_dir = upkeep.index_ledger(books, buckets=8).written[LEDGER]
    counts_by_id_and_file = Counter(
        values(spark.read.parquet(output_dir), "txn_id", "_metadata.file_name")
    )
    assert (
        len({name for _, name in counts_by_id_and_file}) == 8
        and max(counts_by_id_and_file.values()) <= 60
    )
    assert not spark.catalog.listTables()
    assert values(books.ledger(), "*") == values(
        Books(spark, books.source).ledger(), "*"
    )
    assert upkeep.index_ledger(books, buckets=0).written[LEDGER].endswith("-full")


def test_jobs_keyed_by_id_do_not_shuffle_bucketed_ledger(spark, books, scans):
    def run_jobs(target_books):
        metrics = [
            edits.apply_edits(target_books, dry_run=False, update_local=True).figures
        ]
        copied_rows = values(
            review.copy_requested_rows(target_books).rows, "pos", "row_no", "notes"
        )
        metrics += [
            upkeep.compact_ledger(target_books).figures,
            exports.refresh_unreviewed(target_books).figures,
        ]
        return (
            metrics,
            copied_rows,
            values(target_books.ledger(), *LEDGER_FIELDS, user_column_sql("Receipt")),
        )

    expected = run_jobs(Books(spark, books.source))
    with settings(spark, NO_BROADCAST_CONF):
        upkeep.index_ledger(books, buckets=4)
        scans.start()
        assert run_jobs(books) == expected
    bucket_key_pattern = (
        r"SortMergeJoin \[[^]]*key_part|key_part[^]]*\], functions=\[count"
    )
    keyed_plans = [
        plan for plan, _ in scans.writes if re.search(bucket_key_pattern, plan)
    ]
    assert len(keyed_plans) >= 6 and not any(map(shuffles_the_ledger, keyed_plans))
    assert [version.index_buckets for version in books.stored(LEDGER).since(0)] == [
        4
    ] * 4


def test_patches_reuse_base_version_bucketing(spark, books):
    upkeep.index_ledger(books, buckets=4)
    exports.refresh_unreviewed(books, as_patch=True)
    indexed_df = books.indexed_ledger()
    latest_edits_df = get_latest_edits(books.edits())
    actual, expected = (
        values(merges.patch_rows(df, latest_edits_df), *LEDGER_FIELDS)
        for df in (indexed_df, books.ledger())
    )
    assert actual == expected
    assert not shuffles_the_ledger(
        get_executed_plan(
            indexed_df.groupBy("household_id", "txn_key", "key_part").count()
        )
    )


@pytest.mark.parametrize(
    "report", [reports.tag_activity_report, reports.recurring_spend_report]
)
def test_reports_match_between_raw_and_cleaned_ledger(spark, odd_dir, tmp_path, report):
    books = Books(spark, odd_dir, str(tmp_path))
    upkeep.clean_ledger(books)
    raw_job = report(books)
    cleaned_job = report(books, from_cleaned=True)
    assert cleaned_job.figures == raw_job.figures
    for name, output_dir in raw_job.written.items():
        assert read_csv(cleaned_job.written[name]) == read_csv(output_dir) != []


@pytest.mark.parametrize(
    "report, options, recent_years",
    [
        (reports.tag_activity_report, {}, 3),
        (reports.recurring_spend_report, {"terms": ["Food"]}, 4),
    ],
)
def test_old_years_are_pruned_even_when_other_households_need_them(
    make_books, scans, report, options, recent_years
):
    def make_monthly_rows(household_id, years):
        dates = (f"{year}-{month}-01" for year in years for month in range(1, 13))
        return [
            txn(day, txn_date=day, tags="Work", household_id=household_id)
            for day in dates
        ]

    active_rows = [
        row
        for household_id in range(10)
        for row in make_monthly_rows(household_id, range(2010, 2027))
    ]
    rows = (
        active_rows
        + make_monthly_rows(10, range(2013, 2016))
        + make_monthly_rows(11, [2012, 2068])
    )
    books = make_books(
        ledger_rows=rows, category_records=categories(Food=["Groceries"])
    )
    upkeep.clean_ledger(books)
    scans.start()
    job = report(books, from_cleaned=True, **options)
    assert [
        max(counts) for plan, counts in scans.writes if "dynamicpruning" in plan
    ] == [12 * (10 * recent_years + 3 + 1)]
    assert set(values(job.rows, "household_id")) == set(range(12))
