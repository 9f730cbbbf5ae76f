"""Tests for report job options and output tables."""

from collections import Counter
from datetime import date

import pytest

from tallyhouse import Books, EmptySelectionError, MissingColumnsError, SetupError
from tallyhouse.jobs import reports, upkeep
from tallyhouse.operators.reports import tags
from tallyhouse.operators.reports.business import typed_business_rows
from tallyhouse.plans import recurring_sql, reports_sql
from tallyhouse.runtime import sizing
from tallyhouse.sources.books import CATEGORIES, LEDGER
from tests.support import (
    categories,
    read_csv,
    run_duckdb_sql,
    get_scan_row_counts,
    txn,
    values,
    write_table,
)


@pytest.fixture
def books(make_books):
    return make_books(
        ledger_rows=[
            txn("a", merchant="apple", txn_date="2026-03-01", tags="Work,Work"),
            txn("b", merchant="Total", txn_date="2025-06-30", amount="4", tags="Work"),
            txn(
                "c",
                merchant="Zed",
                txn_date="2023-12-31",
                category="Flights",
                tags="Trip",
            ),
            txn("d", txn_date="2026-01-01", category="Transfer"),
            txn("e", txn_date="2026-01-01", category="Mystery"),
            txn("f", txn_date="soon"),
        ],
        category_records=categories(
            Food=["Groceries"], Travel=["Flights"], Transfers=["Transfer"]
        ),
    )


def sheet(job, name, *columns):
    return [
        tuple(row[column] for column in columns) for row in read_csv(job.written[name])
    ]


def test_group_net_options(books):
    job = reports.group_net_report(books, as_of_year=2025, include_unmapped=True)
    assert sheet(
        job, "group_net_by_year.csv", "txn_year", "group_name", "net_amount"
    ) == [
        ("2025", "Food", "4.00"),
        ("2026", "Food", "-10.00"),
        ("2026", "Transfers", "-10.00"),
        ("2026", "Unmapped", "-10.00"),
        ("2023", "Travel", "-10.00"),
    ]
    assert job.figures == {"rows_read": 6, "mappings_loaded": 3}
    assert values(
        books.stored("quarantine/group_net_rows").read(), "txn_date", "invalid_fields"
    ) == [("soon", "txn_date")]


def test_yearly_pivots_default_to_years_in_data(books):
    job = reports.yearly_pivot_report(
        books, exclude_groups=["TRANSFER"], exclude_categories=["myst"]
    )
    assert job.figures == {
        "rows_read": 6,
        "rows_excluded": 2,
        "rows_included": 3,
        "years": [2026, 2025, 2023],
    }
    assert len(job.written) == 11
    assert sheet(
        job, "yearly_pivots/merchant", "merchant", "is_total", "y2023", "total"
    ) == [
        ("apple", "false", "0.00", "-10.00"),
        ("Total", "false", "0.00", "4.00"),
        ("Zed", "false", "-10.00", "-10.00"),
        ("", "true", "-10.00", "-16.00"),
    ]


def test_yearly_pivots_scan_ledger_once_and_share_one_sort(
    spark, books, scans, monkeypatch
):
    monkeypatch.setattr(sizing, "_BYTES_WORTH_A_TASK", 1)
    scans.start()
    job = reports.yearly_pivot_report(books)
    assert sum("txn_date" in plan for plan, _ in scans.writes) == 1
    sheet_plans = [
        plan.partition("InMemoryTableScan")[0]
        for plan, _ in scans.writes
        if "InMemoryTableScan" in plan
    ]
    assert len(sheet_plans) == 11 and not any(
        "Sort" in plan or "Exchange" in plan for plan in sheet_plans
    )
    for name in job.written:
        rows = read_csv(job.written[name])
        key_columns = list(rows[0])[1 : list(rows[0]).index("is_total")]
        sort_keys = [
            (row["is_total"], *(row[column].lower() for column in key_columns))
            for row in rows
        ]
        assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_empty_ledger_produces_empty_sheets(make_books):
    job = reports.yearly_pivot_report(make_books())
    assert (
        job.figures["years"] == []
        and [read_csv(output_dir) for output_dir in job.written.values()] == [[]] * 11
    )


def test_years_option_selects_columns_without_filtering_rows(books):
    job = reports.yearly_pivot_report(books, years=[2025, 2026])
    assert job.rows.columns[-3:] == ["y2025", "y2026", "total"]
    assert sheet(job, "yearly_pivots/tag", "tag", "total") == [
        ("Trip", "0.00"),
        ("Work", "-16.00"),
        ("", "-16.00"),
    ]


def test_business_report_zero_fills_groups_without_transactions(books):
    job = reports.business_report(
        books, fiscal_year=2026, include_groups=["food", "tra", "!fers"]
    )
    assert job.figures == {"groups": ["Food", "Travel"], "transactions": 1}
    assert len(job.written) == 12
    assert sheet(
        job, "business_2026/group", "group_name", "txn_count", "gross_amount"
    ) == [
        ("Food", "1", "10.00"),
        ("Travel", "0", "0.00"),
        ("", "1", "10.00"),
    ]
    assert sheet(job, "business_2026/transactions", "txn_id") == [("a",)]
    with pytest.raises(EmptySelectionError):
        reports.business_report(
            books, fiscal_year=2026, include_groups=["food"], exclude_groups=["-oo"]
        )


def test_business_report_prunes_cleaned_ledger_to_one_year(make_books):
    fiscal_year_rows = [
        txn("a", tags="Work"),
        txn("b", hidden="maybe"),
        txn("c", amount="ten"),
        txn("d", amount=" "),
    ]
    books = make_books(
        ledger_rows=[
            *fiscal_year_rows,
            *(txn(f"old{n}", txn_date="2024-05-26", household_id=2) for n in range(50)),
        ],
        category_records=categories(Food=["Groceries"]),
    )
    options = {"fiscal_year": 2026, "include_groups": ["food"]}
    with pytest.raises(SetupError):
        reports.business_report(books, from_cleaned=True, **options)

    upkeep.clean_ledger(books)
    raw_job, cleaned_job = (
        reports.business_report(books, from_cleaned=flag, **options)
        for flag in (False, True)
    )
    assert sheet(cleaned_job, "business_2026/transactions", "txn_id") == [
        ("a",),
        ("b",),
    ]
    assert all(
        read_csv(path) == read_csv(raw_job.written[name])
        for name, path in cleaned_job.written.items()
    )
    business_df = typed_business_rows(
        upkeep.read_cleaned_rows(books), books.read(CATEGORIES), ["Food"], 2026
    )
    assert max(get_scan_row_counts(business_df)) == 2


def test_partially_written_cleaned_ledger_is_ignored(books):
    upkeep.clean_ledger(books)
    typed_table = books.stored(upkeep.TYPED_LEDGER)
    typed_table.replace(typed_table.read().limit(1), "crashed", ["txn_year"])
    assert values(upkeep.read_cleaned_rows(books), "txn_id") == list("abcdef")


@pytest.mark.parametrize(
    ("period", "in_window", "pivot"),
    [
        ({}, 4, [("Work", "-6.00"), ("", "-6.00")]),
        ({"lookback_years": 1}, 3, [("Work", "-10.00"), ("", "-10.00")]),
        (
            {"end_date": date(2025, 6, 30)},
            2,
            [("Work", "4.00"), ("Trip", "-10.00"), ("", "-6.00")],
        ),
        (
            {"start_date": date(2023, 12, 31)},
            5,
            [("Work", "-6.00"), ("Trip", "-10.00"), ("", "-16.00")],
        ),
    ],
)
def test_tag_report_filters_by_period(books, period, in_window, pivot):
    job = reports.tag_activity_report(books, **period)
    assert len(job.written) == 8
    assert (
        job.figures["rows_read"],
        job.figures["rows_in_window"],
        job.figures["distinct_tags"],
    ) == (6, in_window, len(pivot) - 1)
    assert sheet(job, "tag_activity/year_pivot", "tag", "total") == pivot
    for row in read_csv(job.written["tag_activity/year_pivot"]):
        assert sum(
            float(value) for name, value in row.items() if name.startswith("net_")
        ) == float(row["total"])


@pytest.mark.parametrize(
    "period",
    [
        {"lookback_years": 0},
        {"start_date": date(2026, 3, 2)},
        {"start_date": date(2025, 1, 2), "end_date": date(2025, 1, 1)},
    ],
)
def test_invalid_period_raises(books, period):
    with pytest.raises(SetupError):
        reports.tag_activity_report(books, **period)


def test_missing_optional_columns_use_defaults_and_missing_required_columns_raise(
    spark, tmp_path
):
    write_table(
        tmp_path / f"{LEDGER}.parquet",
        LEDGER,
        [txn("a", tags="Work")],
        without=["merchant", "category"],
    )
    books = Books(spark, str(tmp_path))
    assert sheet(
        reports.tag_activity_report(books), "tag_activity/by_merchant", "merchant"
    ) == [("(blank)",), ("",)]
    with pytest.raises(MissingColumnsError, match="category$"):
        reports.yearly_pivot_report(books)


def test_backlog_joins_accounts_by_id_when_available(make_books):
    accounts = [
        {
            "account_id": "1",
            "display_name": "Checking",
            "subtype": {"display": "By name"},
        },
        {"account_id": "2", "display_name": "Renamed", "subtype": {"display": "By id"}},
    ]
    queue = [
        txn("a", **{"Account ID": " 2"}),
        txn("b", amount="ten", **{"Account ID": "3"}),
    ]
    job = reports.backlog_report(
        make_books(review_queue=queue, account_records=accounts)
    )
    assert len(job.written) == 11
    assert sheet(
        job, "backlog/transactions", "account_subtype", "amount", "is_total"
    ) == [
        ("By id", "-10.00", "false"),
        ("(unmapped)", "0.00", "false"),
        ("", "-10.00", "true"),
    ]
    assert sheet(
        job, "backlog/account_category_matrix", "row_key", "col_key", "txn_count"
    ) == [
        ("Checking", "", "2"),
        ("Checking", "Groceries", "2"),
        ("", "", "2"),
        ("", "Groceries", "2"),
    ]


def test_wide_pivots_match_long_format_tables(spark, odd_dir, either_size):
    expected = Counter()
    for cell in run_duckdb_sql(
        reports_sql.BACKLOG_COUNT_MATRIX_SQL, odd_dir
    ).to_pylist():
        expected[
            cell["matrix"], cell["household_id"], cell["row_pos"], cell["col_key"]
        ] = cell["txn_count"]
    for cell in run_duckdb_sql(
        recurring_sql.RECURRING_MONTHLY_TREND_SQL, odd_dir
    ).to_pylist():
        expected[
            "monthly_trend", cell["household_id"], cell["pos"], cell["txn_month"]
        ] = float(cell["spend"])
        expected["monthly_trend", cell["household_id"], cell["pos"], ""] = float(
            cell["series_total"]
        )

    actual = Counter()
    for name, output_dir in reports.export_wide_pivots(
        Books(spark, odd_dir), width=4
    ).written.items():
        header = {}
        for row in read_csv(output_dir):
            cells = {
                column: row[column]
                for column in ("c1", "c2", "c3", "c4")
                if row[column]
            }
            if row["row_pos"] == "0":
                header = cells
                continue
            assert cells.keys() == header.keys()
            row_key = (
                name.removeprefix("wide_pivots/"),
                int(row["household_id"]),
                int(row["row_pos"]),
            )
            actual.update(
                {
                    (*row_key, header[column]): float(value)
                    for column, value in cells.items()
                }
            )
            actual[*row_key, ""] = float(row["total"])
    assert actual == expected


def test_single_household_pivots_have_named_columns(make_books):
    queue = [
        txn("a", merchant="total"),
        txn("b", merchant="a.b", account="Card"),
        txn("c", household_id=2),
    ]
    job = reports.export_wide_pivots(make_books(review_queue=queue), household_id=1)
    assert read_csv(job.written["wide_pivots_1/account_merchant"]) == [
        {"Name": "Card", "Total": "1", "a.b": "1", "total (2)": "0"},
        {"Name": "Checking", "Total": "1", "a.b": "0", "total (2)": "1"},
        {"Name": "", "Total": "2", "a.b": "1", "total (2)": "1"},
    ]


@pytest.mark.parametrize("start", [None, date(2024, 3, 15)])
@pytest.mark.parametrize("end", [None, date(2025, 8, 9)])
def test_pre_aggregated_counts_match_full_ledger_windows_and_row_counts(
    spark, sample_dir, start, end
):
    ledger_df = Books(spark, sample_dir).ledger()
    period_counts_df = tags.count_rows_by_period(ledger_df, start, end)
    windows_df = tags.compute_date_windows(period_counts_df, 2, start, end)
    assert sorted(windows_df.collect()) == sorted(
        tags.compute_date_windows(ledger_df, 2, start, end).collect()
    )
    household_counts_df = (
        tags.in_window(period_counts_df, windows_df).groupBy("household_id").sum("rows")
    )
    assert dict(household_counts_df.collect()) == dict(
        tags.in_window(ledger_df, windows_df).groupBy("household_id").count().collect()
    )
