"""Tests for the outputs and metrics of the export and maintenance jobs."""

import json
from collections import Counter
from contextlib import suppress
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import Books, MissingColumnsError
from tallyhouse.jobs import exports, upkeep
from tallyhouse.jobs.loading import load_files
from tallyhouse.schema import HEADERS
from tallyhouse.sources.books import LEDGER, PAGES
from tallyhouse.sources.files import read_name_id_map
from tallyhouse.sources.formats import read_ledger_export
from tests.support import (
    categories,
    get_executed_plan,
    page,
    read_csv,
    read_json,
    read_text,
    result,
    saved,
    txn,
    user_column_sql,
    values,
    write_table,
)


def test_full_pull_exports_flat_csv_and_nested_json(make_books):
    tagged_result = result(
        "a", tags=[{"name": "Work"}, {"name": ""}, {"name": "Trip"}], needsReview=False
    )
    books = make_books(
        export_pages=[
            page(
                [tagged_result, result("b", merchant=None, merchantName="Fallback")],
                "full",
            ),
            *(
                page(body, "full")
                for body in (None, '{"allTransactions":', '{"errors": []}')
            ),
            page([result("other kind")]),
        ]
    )
    job = exports.export_transactions(books)
    assert job.figures == {"total": 2, "unreviewed": 1, "unreadable_pages": 3}
    csv_rows = read_csv(job.written["all_transactions.csv"])
    assert list(csv_rows[0]) == [
        "household_id",
        "page_id",
        "result_no",
        *HEADERS.values(),
    ]
    assert [(row["Merchant"], row["Tags"]) for row in csv_rows] == [
        ("Shop", "Work,Trip"),
        ("Fallback", ""),
    ]
    assert [
        row["Transaction ID"]
        for row in read_csv(job.written["unreviewed_transactions.csv"])
    ] == ["b"]
    assert len(read_json(job.written["all_transactions.json"])) == 2
    (record,) = read_json(job.written["unreviewed_transactions.json"])
    assert (record["category"]["name"], record["amount"], record["needsReview"]) == (
        "Groceries",
        -10,
        True,
    )
    reasons = values(books.stored(exports.PAGE_QUARANTINE).read(), "page_id", "reason")
    assert reasons == [
        (2, "empty body"),
        (3, "not valid JSON"),
        (4, "no results array"),
    ]


def test_export_preserves_numeric_text_despite_type_mismatch_in_other_fields(
    make_books,
):
    results = [
        '{"id": 200000000000186558, "amount": 1234567890123456.78, "plaidName": 12345678.5}',
        '{"id": "b", "amount": 1.00499999999999999999, "plaidName": 12.50, "category": 7, "tags": {}}',
    ]
    pages = [
        page(f'{{"allTransactions": {{"results": [{result_json}]}}}}', "full")
        for result_json in results
    ]
    assert values(
        exports.export_transactions(make_books(export_pages=pages)).rows,
        "txn_id",
        "amount",
        "raw_name",
    ) == [
        ("200000000000186558", Decimal("1234567890123456.78"), "12345678.5"),
        ("b", Decimal("1.00"), "12.50"),
    ]


@pytest.mark.parametrize(
    "job", [exports.export_transactions, exports.back_up_transactions]
)
def test_pages_with_trailing_content_after_json_are_quarantined(make_books, job):
    body = '{"allTransactions":{"results":[{"id":"b"}]}}'
    suffixes = [
        ',"x":1',
        f',"value":{body}',
        '},"x":{"y":null',
        "}}",
        ',"whole":true}',
        " x",
        f" {body}",
        "]",
        ",",
    ]
    books = make_books(
        export_pages=[page(f" {body}{suffix}\n", "full") for suffix in ("", *suffixes)]
    )
    assert values(job(books).rows, "page_id") == [1]
    assert values(books.stored(exports.PAGE_QUARANTINE).read(), "page_id") == list(
        range(2, len(suffixes) + 2)
    )


def test_backup_preserves_all_fields_and_numeric_precision(spark, tmp_path):
    results = [
        r'{"id": "a", "pending": true, "Pending": "true", "amount": 1234567890123456.780, "needsReview": "yes", '
        r'"a/b~": {"deep": [[], {}, [null, "{}", -1e2]], "": "x"}, "twice": 1, "twice": " s\"n1\u00e9\n"}',
        '"n5"',
        "7.50",
        "null",
        "{}",
    ]
    body = f'{{"allTransactions": {{"results": [{", ".join(results)}]}}}}'
    books = Books(spark, str(tmp_path))
    load_files(books, table=PAGES, paths=[saved(tmp_path / "7" / "page.json", body)])
    job = exports.back_up_transactions(books)
    assert job.figures == {"total": 5, "unreviewed": 1}

    def parse_lossless(text):
        return json.loads(text, parse_float=lambda literal: (literal,))

    lines = read_text(job.written["backup/all_transactions.json"]).splitlines()
    assert [parse_lossless(line)["result"] for line in lines] == list(
        map(parse_lossless, results)
    )
    assert (
        read_text(job.written["backup/unreviewed_transactions.json"]).splitlines()
        == lines[:1]
    )
    assert values(
        job.rows, "result_no", "path", "json_type", "text_value", "number_value"
    ) == [
        (1, "/Pending", "string", "true", None),
        (1, "/amount", "number", None, 1234567890123456.78),
        (1, "/a~1b~0/", "string", "x", None),
        (1, "/a~1b~0/deep/0", "array", None, None),
        (1, "/a~1b~0/deep/1", "object", None, None),
        (1, "/a~1b~0/deep/2/0", "null", None, None),
        (1, "/a~1b~0/deep/2/1", "string", "{}", None),
        (1, "/a~1b~0/deep/2/2", "number", None, -100),
        (1, "/id", "string", "a", None),
        (1, "/needsReview", "string", "yes", None),
        (1, "/pending", "boolean", "true", None),
        (1, "/twice", "string", ' s"n1é\n', None),
        (2, "", "string", "n5", None),
        (3, "", "number", None, 7.5),
        (4, "", "null", None, None),
        (5, "", "object", None, None),
    ]


def test_backup_flattens_deep_and_wide_json_without_shuffle(make_books):
    deep = '{"k": [' * 150 + "1" + "]}" * 150
    wide = ", ".join(f'"k{key % 5000}": {key}' for key in range(10_000))
    books = make_books(
        export_pages=[
            page(f'{{"allTransactions": {{"results": [{deep}, {{{wide}}}]}}}}', "full")
        ]
    )
    job = exports.back_up_transactions(books)
    expected = {"/k/0" * 150: 1} | {f"/k{key}": key + 5000 for key in range(5000)}
    assert values(job.rows, "path", "number_value") == sorted(expected.items())
    assert all(
        job.written["backup/all_transactions.json"] in file
        for file in job.rows.inputFiles()
    )
    assert "Exchange" not in get_executed_plan(job.rows)


def test_backup_matches_python_json_parser(spark, sample_dir):
    json_types = {
        str: "string",
        float: "number",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }

    def flatten(value, path=""):
        if not (isinstance(value, dict | list) and value):
            text = (
                json.dumps(value)
                if isinstance(value, bool)
                else value if isinstance(value, str) else None
            )
            return [
                (
                    path,
                    json_types[type(value)],
                    text,
                    value if isinstance(value, float) else None,
                )
            ]
        children = value.items() if isinstance(value, dict) else enumerate(value)
        return [
            leaf for key, child in children for leaf in flatten(child, f"{path}/{key}")
        ]

    expected = Counter()
    for raw_page in pq.read_table(
        f"{sample_dir}/{PAGES}.parquet", filters=[("pull_kind", "=", "full")]
    ).to_pylist():
        with suppress(ValueError, TypeError, KeyError):
            for result_no, record in enumerate(
                json.loads(raw_page["body"], parse_int=float)["allTransactions"][
                    "results"
                ],
                1,
            ):
                expected.update(
                    (raw_page["household_id"], raw_page["page_id"], result_no, *leaf)
                    for leaf in flatten(record)
                )
    actual = exports.back_up_transactions(Books(spark, sample_dir)).rows.toArrow()
    assert expected and Counter(zip(*actual.to_pydict().values())) == expected


def test_replace_ledger_overwrites_only_pulled_households(make_books):
    books = make_books(
        ledger_rows=[txn("stale"), txn("theirs", household_id=2)],
        export_pages=[
            page([result("old")], "full"),
            page([result("a"), result("b", needsReview=False)], "full", run_id=2),
        ],
    )
    exports.export_transactions(books, replace_ledger=True)
    assert [txn_id for _, txn_id in values(books.ledger(), "row_no", "txn_id")] == [
        "theirs",
        "a",
        "b",
    ]
    assert values(books.queue(), "txn_id") == ["a"]


@pytest.mark.parametrize("as_patch", [False, True])
def test_refresh_preserves_user_columns_and_is_idempotent(make_books, as_patch):
    books = make_books(
        ledger_rows=[
            txn("a", notes="first"),
            txn(" a", notes="last", receipt="r-1"),
            txn(None, amount="oops"),
        ],
        export_pages=[
            page(
                [
                    result("a", amount=-1),
                    result("a", amount=-2),
                    result("new"),
                    result(" "),
                ]
            )
        ],
    )
    expected = [
        (1, "a", "-10.00", "first", None),
        (2, "a", "-2", None, "r-1"),
        (3, None, "oops", None, None),
        (4, "new", "-10", None, None),
    ]
    for expected_counts in ((1, 1), (2, 0)):
        metrics = exports.refresh_unreviewed(books, as_patch=as_patch).figures
        assert (metrics["updated"], metrics["appended"]) == expected_counts
        assert (
            values(
                books.ledger(),
                "row_no",
                "txn_id",
                "amount",
                "notes",
                user_column_sql("receipt"),
            )
            == expected
        )


def test_refresh_replaces_queue_only_for_pulled_households(make_books):
    books = make_books(
        review_queue=[
            txn("stale"),
            txn("emptied", household_id=2),
            txn("not pulled", household_id=3),
        ],
        export_pages=[
            page([result("latest")], run_id=2),
            page([result("earlier run")], run_id=1),
            page([], household_id=2),
            page("timed out", household_id=3),
        ],
    )
    job = exports.refresh_unreviewed(books)
    assert values(books.queue(), "txn_id") == ["latest", "not pulled"]
    assert {
        row["Transaction ID"]
        for row in read_csv(job.written["unreviewed_transactions.csv"])
    } == {"latest", "not pulled"}
    assert {
        row["merchant"]
        for row in read_json(job.written["unreviewed_transactions.json"])
    } == {"Shop"}


def test_refresh_works_without_existing_ledger(spark, tmp_path):
    write_table(tmp_path / "landed.parquet", PAGES, [page([result("a")])])
    books = Books(
        spark,
        str(tmp_path / "nothing"),
        str(tmp_path / "home"),
        {PAGES: str(tmp_path / "landed.parquet")},
    )
    assert values(exports.refresh_unreviewed(books).rows, "row_no", "action") == [
        (None, "appended")
    ]
    assert values(books.ledger(), "row_no", "txn_id") == [(1, "a")]


def test_exported_name_id_maps_load_as_lookup_tables(spark, make_books):
    records = [
        ("Work", "1"),
        (" Trip ", " 2 "),
        ("", "3"),
        ("Work", "4"),
        ("Gone", None),
        (None, "5"),
    ]
    job = exports.export_name_id_maps(
        make_books(
            tag_records=[
                {"tag_name": name, "tag_id": tag_id} for name, tag_id in records
            ]
        )
    )
    assert job.figures == {
        "categories": 0,
        "tags": 4,
        "usable_categories": 0,
        "usable_tags": 2,
    }
    assert json.loads(read_text(job.written["tags.json"])) == {
        "": "3",
        " Trip ": " 2 ",
        "Gone": None,
        "Work": "4",
    }
    assert json.loads(read_text(job.written["categories.json"])) == {}
    assert [row["Tag Name"] for row in read_csv(job.written["tags.csv"])] == [
        "",
        " Trip ",
        "Gone",
        "Work",
    ]
    lookup_df = read_name_id_map(spark, job.written["tags.json"])
    assert values(lookup_df, "entry_name", "entry_id") == [("Trip", "2"), ("Work", "4")]


def test_category_and_account_files_are_sorted(make_books):
    books = make_books(
        category_records=categories(food=["b", "A"], Travel=["c"]),
        account_records=[
            {"display_name": "b"},
            {"display_name": "z", "household_id": 0},
            {"display_name": "A"},
        ],
    )
    output_path = exports.export_category_groups(books).written["category_groups.csv"]
    assert read_text(output_path).splitlines() == [
        "Category Name,Category ID,Group Name,Group ID",
        "A,c-A,food,g-food",
        "b,c-b,food,g-food",
        "c,c-c,Travel,g-Travel",
    ]
    accounts_job = exports.export_account_groups(books)
    assert [
        row["Account"] for row in read_csv(accounts_job.written["account_groups.csv"])
    ] == ["z", "A", "b"]
    assert accounts_job.figures == {"accounts": 3}


def test_clean_ledger_partitions_by_year_and_quarantines_raw_invalid_rows(make_books):
    books = make_books(
        ledger_rows=[
            txn("a"),
            txn("b", txn_date="1/2/24"),
            txn(" c ", amount="ten", hidden="t"),
        ]
    )
    job = upkeep.clean_ledger(books)
    assert sorted(
        path.name for path in Path(job.written["typed_ledger"]).glob("txn_year=*")
    ) == ["txn_year=2024", "txn_year=2026"]
    assert values(books.stored("typed_ledger").read(), "txn_id") == ["a", "b"]
    rejected_df = books.stored("quarantine/ledger_rows").read()
    assert values(rejected_df, "txn_id", "amount", "invalid_fields") == [
        (" c ", "ten", "amount,hidden")
    ]


def test_clean_ledger_reports_all_missing_required_columns(spark, tmp_path):
    write_table(
        tmp_path / f"{LEDGER}.parquet",
        LEDGER,
        [txn("a")],
        without=["amount", "category", "notes"],
    )
    with pytest.raises(MissingColumnsError, match="amount, category$"):
        upkeep.clean_ledger(Books(spark, str(tmp_path)))


def test_csv_export_round_trips_edge_case_strings(make_books):
    notes = [
        "a\r\nb",
        "a\rb",
        "\n",
        " a ",
        "\\",
        '\\"',
        '"',
        '""',
        "\x00",
        "#a",
        "\N{BYTE ORDER MARK}a",
        "null",
        "=1+1",
        "é" * 70_000,
    ]
    books = make_books(
        ledger_rows=[txn("a", notes=note, needs_review=note) for note in notes]
    )
    upkeep.export_ledger_csv(books)
    reexported_df = upkeep.export_ledger_csv(books).rows
    assert values(reexported_df, "row_no", "notes", "needs_review") == [
        (row_no, note, note) for row_no, note in enumerate(notes, 1)
    ]


def test_csv_export_can_be_used_as_ledger_source(spark, make_books):
    books = make_books(ledger_rows=[txn("a", notes=""), txn("b", notes="two\nlines")])
    csv_books = Books(
        spark,
        books,
        locations={LEDGER: upkeep.export_ledger_csv(books).written["ledger.csv"]},
    )
    assert sorted(csv_books.ledger().collect()) == sorted(books.ledger().collect())


def test_read_ledger_export_rejects_reordered_columns(spark, tmp_path):
    headers = ["row_no", "household_id", *reversed(HEADERS.values())]
    (tmp_path / "edited.csv").write_text(",".join(headers) + "\n1,1" + ",x" * 11)
    with pytest.raises(Exception, match="header does not conform"):
        read_ledger_export(spark, str(tmp_path / "edited.csv")).collect()


def test_compaction_archives_superseded_rows_and_is_idempotent(make_books):
    books = make_books(
        ledger_rows=[txn("a", notes="old"), txn("a "), txn(None), txn(None)]
    )
    assert upkeep.compact_ledger(books).figures == {"superseded": 1, "conflicting": 1}
    assert upkeep.compact_ledger(books).figures == {"superseded": 0, "conflicting": 0}
    assert values(books.ledger(), "row_no") == [2, 3, 4]
    assert values(
        books.stored("superseded_rows").read(), "row_no", "kept_row_no", "notes"
    ) == [(1, 2, "old")]
