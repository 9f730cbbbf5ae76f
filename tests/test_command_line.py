"""End-to-end CLI tests of a household's workflow, starting from raw input files."""

import csv
import json

import pytest

from tallyhouse import Books, MissingColumnsError, SetupError
from tallyhouse.cli import JOBS, main
from tallyhouse.jobs import exports
from tallyhouse.jobs.loading import load_files
from tallyhouse.sources.books import ACCOUNTS, CATEGORIES, EDITS, LEDGER, PAGES, QUEUE
from tests.support import page, read_csv, result, saved, values

LEDGER_CSV = """Transaction ID,Date,merchant_name,Amount,Category,Needs Review,Receipt
a,2026-01-05,Café Été,-4.50,Uncategorized,True,r-1
b,1/6/26,Grocer,($20.00),Groceries,False,
"""


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_job(job, *options):
        main([job, "--home", str(tmp_path / "home"), *map(str, options)])
        return json.loads(capsys.readouterr().out)

    return run_job


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0
    assert "--home" in capsys.readouterr().out


def test_end_to_end_from_raw_files_to_reports(run, tmp_path):
    files = {
        "ledger_rows": saved(tmp_path / "7" / "all.csv", LEDGER_CSV, "cp1252"),
        "review_queue": saved(
            tmp_path / "7" / "open.csv", "\n".join(LEDGER_CSV.splitlines()[:2])
        ),
        "category_records": saved(
            tmp_path / "groups.csv",
            "Category Name,Category ID,Group Name\nGroceries,1,Food\nCoffee,2,Food",
        ),
        "tag_records": saved(tmp_path / "tags.json", '{\n  "Treat": "9"\n}'),
        "term_lines": saved(
            tmp_path / "merchants.txt", "# drinks\r\nCAFÉ\r\n", "utf-8-sig"
        ),
    }
    for table, path in files.items():
        run("load-files", "--table", table, "--paths", path)

    (row,) = read_csv(
        run("review-batch", "--filter-type", "merchants")["written"]["review_batch.csv"]
    )
    assert (row["Merchant"], row["Receipt"]) == ("Café Été", "r-1")
    with (tmp_path / "edited.csv").open("w", newline="") as file:
        edited_row = row | {"Category": "Coffee", "Tags": "Treat", "Needs Review": "no"}
        csv.writer(file).writerows([edited_row.keys(), edited_row.values()])
    run("load-files", "--table", "edit_rows", "--paths", tmp_path / "edited.csv")

    assert run("apply-edits")["figures"] == {"planned": 1, "skipped": 0}
    assert run("outbox")["figures"] == {"edits": 1, "calls": 3}
    assert run("apply-edits", "--local-only")["figures"]["remaining"] == 0
    (total,) = read_csv(
        run("group-net", "--as-of-year", 2026)["written"]["group_net_by_year.csv"]
    )
    assert (total["household_id"], total["group_name"], total["net_amount"]) == (
        "7",
        "Food",
        "-24.50",
    )
    assert (
        run("tag-report", "--end-date", "2026-01-05")["figures"]["rows_in_window"] == 1
    )
    low_thresholds = [
        "--min-occurrences",
        1,
        "--min-months",
        1,
        "--min-confidence",
        0,
        "--min-annual-spend",
        10,
    ]
    assert (
        run("recurring-report", "--terms", "food", *low_thresholds)["figures"][
            "candidates"
        ]
        == 1
    )
    (month,) = read_csv(
        run("query", "--name", "monthly_cash_flow")["written"][
            "queries/monthly_cash_flow"
        ]
    )
    assert month["spending"] == "24.50"


def test_setup_error_exits_with_clear_message(run, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("clean-ledger")
    assert exc_info.value.code == 2
    assert "no ledger_rows table" in capsys.readouterr().err


def test_exported_lookup_tables_round_trip(spark, sample_dir, tmp_path):
    original = Books(spark, sample_dir)
    reloaded = Books(spark, str(tmp_path))
    load_files(
        reloaded,
        table=CATEGORIES,
        paths=exports.export_category_groups(original).written.values(),
    )
    accounts = exports.export_account_groups(original)
    load_files(reloaded, table=ACCOUNTS, paths=accounts.written.values())
    category_columns = ("category_name", "category_id", "group_name", "group_id")
    assert values(
        exports.export_category_groups(reloaded).rows, *category_columns
    ) == values(exports.export_category_groups(original).rows, *category_columns)
    account_columns = accounts.rows.columns[1:]
    assert values(
        exports.export_account_groups(reloaded).rows, *account_columns
    ) == values(accounts.rows, *account_columns)


def test_saved_pages_and_legacy_edit_files_are_appended_in_order(spark, tmp_path):
    books = Books(spark, str(tmp_path / "nothing"))
    for run_id in (1, 2):
        page_path = saved(
            tmp_path / f"run{run_id}" / "page-400.json",
            page([result("a", amount=-run_id)])["body"],
        )
        load_files(
            books,
            table=PAGES,
            paths=[page_path],
            household_id=5,
            append=True,
            pull_kind="unreviewed",
            run_id=run_id,
        )
        legacy_edits_path = saved(
            tmp_path / f"edits{run_id}.csv",
            f"id,category_id,needs_review\na,c-{run_id},false",
        )
        load_files(
            books,
            table=EDITS,
            paths=[legacy_edits_path],
            household_id=5,
            append=True,
            raw_ids=True,
        )
        load_files(
            books,
            table=QUEUE,
            paths=[saved(tmp_path / "queue.csv", LEDGER_CSV)],
            household_id=5,
            append=True,
        )
    assert values(books.queue(), "queue_no", "txn_id") == [
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (4, "b"),
    ]
    assert values(books.read(PAGES), "page_id", "run_id", "page_offset") == [
        (1, 1, 400),
        (2, 2, 400),
    ]
    assert values(exports.refresh_unreviewed(books).rows, "household_id", "amount") == [
        (5, -2)
    ]
    assert values(books.edits(), "edit_no", "batch_id", "category_id", "merchant") == [
        (1, 1, "c-1", None),
        (2, 2, "c-2", None),
    ]


def test_load_files_rejects_missing_household_or_required_columns(spark, tmp_path):
    books = Books(spark, str(tmp_path))
    with pytest.raises(SetupError, match="no household"):
        load_files(
            books,
            table=LEDGER,
            paths=[saved(tmp_path / "whose" / "all.csv", LEDGER_CSV)],
        )
    with pytest.raises(MissingColumnsError, match="txn_date, category"):
        load_files(
            books,
            table=LEDGER,
            paths=[saved(tmp_path / "thin.csv", "id,Amount\na,1")],
            household_id=1,
        )
