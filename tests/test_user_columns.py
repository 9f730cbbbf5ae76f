"""Test that every job preserves user-defined columns, regardless of their names."""

import csv
from pathlib import Path

from tallyhouse import Books
from tallyhouse.jobs import edits, exports, review, upkeep
from tallyhouse.jobs.loading import load_files
from tallyhouse.jobs.round_trip import run_file_cycle
from tallyhouse.plans import edits_sql, ingest
from tallyhouse.plans.common_sql import TABLES_SQL, cast_fields
from tallyhouse.schema import LEDGER_FIELDS, REQUIRED_FIELDS, HEADERS
from tallyhouse.sources.books import EDITS, LEDGER, PAGES, SCHEMAS
from tallyhouse.streaming import edits as edit_streams
from tallyhouse.streaming import pulls
from tallyhouse.streaming.replay import replay_tables
from tests.support import (
    ack,
    edit,
    page,
    result,
    run_duckdb_sql,
    txn,
    make_upload,
    values,
    write_table,
)
from tests.test_uploads import (
    resolve_column_positions,
    read_decoded_files,
    parse_header_and_records,
)

INTERNAL_COLUMN_NAMES = """Action Origin POS edit_no edit copies conflicting kept_row_no txn_key key_part page_id result_no
    edited_by unedited edits_applied edit_count source_no run_no found group user_columns _salt _row""".split()
USER_COLUMNS = {name: f"my {name}" for name in INTERNAL_COLUMN_NAMES}


def read_exported_files(folder):
    files = []
    for path in sorted(Path(folder).rglob("part-*.csv")):
        with path.open(newline="") as file:
            files.append(list(csv.reader(file)))
    return sorted(files, key=lambda records: len(records[0]))


def test_ledger_and_queue_rewrites_preserve_user_columns_with_internal_names(
    make_books,
):
    rows = [txn(txn_id, needs_review="y", **USER_COLUMNS) for txn_id in ("a", "a", "b")]
    books = make_books(
        ledger_rows=rows,
        review_queue=[row | {"household_id": 2} for row in rows],
        export_pages=[page([result("a", amount=-1)])],
        edit_rows=[
            edit("b", notes="edited"),
            edit("b", household_id=2, notes="edited"),
        ],
        delivery_acks=[ack(1), ack(2)],
    )
    exports.refresh_unreviewed(books, as_patch=True)
    edits.apply_edits(books, dry_run=False, update_local=True)
    edits.apply_raw_id_edits(books, dry_run=False, update_local=True)
    replay_tables(books, pulls.start_refresh, {PAGES: "page_id"}, batches=1)
    replay_tables(books, edit_streams.start_editing, {EDITS: "batch_id"}, batches=1)
    upkeep.compact_ledger(books)
    edits.reconcile_queue(books)

    user_columns_expr = "map_from_arrays(user_columns.header, user_columns.value)"
    expected = [
        ("a", "-1", None, USER_COLUMNS),
        ("b", "-10.00", "edited", USER_COLUMNS),
    ]
    assert (
        values(books.ledger(), "txn_id", "amount", "notes", user_columns_expr)
        == expected
    )
    queue_rows = values(
        books.queue().filter("household_id = 2"), "queue_no", "notes", user_columns_expr
    )
    assert queue_rows == [
        (1, None, USER_COLUMNS),
        (2, None, USER_COLUMNS),
        (3, "edited", USER_COLUMNS),
    ]
    assert (
        values(
            upkeep.export_ledger_csv(books).rows,
            "txn_id",
            "amount",
            "notes",
            user_columns_expr,
        )
        == expected
    )


def test_wide_schema_with_blank_and_duplicate_headers_round_trips_in_separate_file(
    make_books,
):
    extra_headers = [f"extra {i}" for i in range(250)]
    header = [
        "Notes",
        "id",
        "POS",
        "Memo",
        "Date",
        "Amount",
        "Category",
        "Memo",
        "",
        " notes",
        "row_no",
        *extra_headers,
    ]
    record = [
        "mine",
        "a",
        "till 4",
        '"one,\r\n""two"""',
        "",
        "-5",
        "",
        " 2 ",
        "blank",
        "the cell",
        "x",
        *extra_headers,
    ]
    books = make_books(
        ledger_rows=[txn("theirs", household_id=2)],
        uploaded_files=[
            make_upload(f"{','.join(header)}\n{','.join(record)}"),
            make_upload("Amount\n1"),
        ],
        export_pages=[
            page([result("a", amount=-1), result("appended")]),
            page("timed out"),
        ],
        edit_rows=[edit("a", notes="edited"), edit("a", amount="ten")],
        delivery_acks=[ack(1)],
    )
    job_result = run_file_cycle(books)
    user_columns = [
        (1, "Notes", "mine"),
        (3, "POS", "till 4"),
        (4, "Memo", 'one,\r\n"two"'),
        (8, "Memo", " 2 "),
    ]
    user_columns += [
        (9, "", "blank"),
        (11, "row_no", "x"),
        *((position, name, name) for position, name in enumerate(extra_headers, 12)),
    ]
    actual = values(
        job_result.rows, "refreshed", "edit_no", "amount", "notes", "user_columns"
    )
    assert actual == [(True, 1, "-1", "edited", user_columns)]
    assert len(books.stored(LEDGER).since(0)) == 3
    assert [
        books.stored(f"quarantine/{name}").read().count()
        for name in ("ledger_files", "pages", "edits")
    ] == [1] * 3

    *standard_files, (wide_header, wide_record) = read_exported_files(
        job_result.written["ledger.csv"]
    )
    assert wide_header == [
        "row_no",
        "household_id",
        "Notes",
        *HEADERS.values(),
        *(name for _, name, _ in user_columns[1:]),
    ]
    assert [wide_record[2], *wide_record[14:]] == [value for *_, value in user_columns]
    assert all(
        records[0] == ["row_no", "household_id", *HEADERS.values()]
        for records in standard_files
    )
    assert sorted(
        record[2] for records in standard_files for record in records[1:]
    ) == ["appended", "theirs"]

    reloaded_books = Books(books.spark, books.source)
    load_files(reloaded_books, table=LEDGER, paths=[job_result.written["ledger.csv"]])
    select_exprs = (
        "household_id",
        *LEDGER_FIELDS,
        *(f"coalesce(user_columns.{field}, array())" for field in ("header", "value")),
    )
    assert values(reloaded_books.ledger(), *select_exprs) == values(
        books.ledger(), *select_exprs
    )


def test_appends_to_review_batch_with_user_columns(make_books):
    books = make_books(
        review_queue=[
            txn("a", merchant="Tea", POS="till 4"),
            txn("b", merchant="Teak", POS=None),
        ]
    )
    for term in ("teak", "tea"):
        review.build_review_batch(books, terms=[term], write_mode="append")
    assert values(
        review.read_batch(books),
        "pos",
        "txn_id",
        "user_columns.header",
        "user_columns.value",
    ) == [
        (1, "b", ["POS"], [None]),
        (2, "a", ["POS"], ["till 4"]),
    ]


def test_sample_files_preserve_user_columns_end_to_end(spark, sample_dir, tmp_path):
    ledger_rows, user_columns_by_row = [], []
    for file, _, text in read_decoded_files(sample_dir, "ledger"):
        header, records = parse_header_and_records(text)
        positions = resolve_column_positions(header)
        for record_no, record in enumerate(
            records if set(REQUIRED_FIELDS) <= set(positions) else (), 1
        ):
            by_position = {index: value or None for index, value in enumerate(record)}
            ledger_rows.append(
                {
                    "household_id": file["household_id"],
                    **{field: by_position.get(positions[field]) for field in positions},
                }
            )
            unmapped_positions = sorted(
                set(range(len(header))) - set(positions.values())
            )
            user_columns = [
                (index + 1, header[index] or None, by_position.get(index))
                for index in unmapped_positions
            ]
            user_columns_by_row.append(
                [
                    (file["file_id"], record_no, *column)
                    for column in user_columns or [(0, None, None)]
                ]
            )

    for table in set(SCHEMAS) - {LEDGER}:
        (tmp_path / f"{table}.parquet").symlink_to(f"{sample_dir}/{table}.parquet")
    write_table(tmp_path / f"{LEDGER}.parquet", LEDGER, ledger_rows)
    refreshed = run_duckdb_sql(
        f"{TABLES_SQL} FROM refreshed WHERE row_no IS NOT NULL ORDER BY row_no",
        tmp_path,
    )
    write_table(
        tmp_path / f"{LEDGER}.parquet",
        LEDGER,
        refreshed.drop_columns("page_id").to_pylist(),
    )
    compared_fields = ["txn_id", "merchant", "amount", "category", "needs_review"]
    edited_sql = f"SELECT household_id, edit_no, {cast_fields('t', compared_fields)} FROM ({edits_sql.APPLY_EDITS_SQL}) t"
    row_lineage = zip(
        user_columns_by_row,
        refreshed["page_id"].to_pylist(),
        run_duckdb_sql(f"{edited_sql} ORDER BY row_no", tmp_path).to_pylist(),
    )
    expected = [
        (*column, page_id is not None, *row.values())
        for columns, page_id, row in row_lineage
        for column in columns
    ]

    columns = [
        "file_id",
        "record_no",
        "column_no",
        "header",
        "user_value",
        "refreshed",
        "household_id",
        "edit_no",
    ]
    assert (
        values(ingest.carry_user_columns(spark, sample_dir), *columns, *compared_fields)
        == expected
    )
    assert any(row[2] for row in expected)
