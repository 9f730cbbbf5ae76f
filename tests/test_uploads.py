"""Test upload ingestion against Python's standard codecs and parsers. The malformed files are synthetic."""

import codecs
import csv
import io
import json
import random
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse import Books
from tallyhouse.jobs import upkeep
from tallyhouse.plans import ingest
from tallyhouse.schema import (
    ALIASES,
    LEDGER_FIELDS,
    REQUIRED_FIELDS,
    EDITABLE_FIELDS,
    HEADERS,
)
from tests.support import make_upload, values, write_tables

CORE_HEADER = "Transaction ID,Date,Amount,Category"


def adversarial_uploads():
    rng = random.Random(0)
    header_variants = [
        *HEADERS.values(),
        "id",
        " NOTES ",
        "transaction_id",
        "Merchant_Name",
        "Receipt",
        "",
        '"Amount"',
        "Date",
        "Category ID",
        "needs_review",
    ]
    files = [
        make_upload(content)
        for content in (
            None,
            b"",
            codecs.BOM_UTF8,
            "\n\r\n",
            CORE_HEADER,
            codecs.BOM_UTF8 + b"\xe9",
        )
    ]
    files.append(
        make_upload(
            CORE_HEADER + ',Notes\na,b,c,d,"' + 'long ""cell"",\r\n' * 5000 + '"'
        )
    )
    for _ in range(300):
        header = ",".join(
            rng.sample(CORE_HEADER.split(","), rng.choice([3, 4, 4, 4]))
            + rng.choices(header_variants, k=3)
        )
        body = "".join(
            rng.choices(
                [
                    "a",
                    "é",
                    "€",
                    "NA",
                    " ",
                    "\\",
                    ",",
                    ",",
                    ",",
                    '"',
                    '""',
                    "\n",
                    "\r\n",
                ],
                k=60,
            )
        )
        content = f"{rng.choice(['', '\n'])}{header}\r\n{body}".encode(
            rng.choice(["utf-8", "utf-8-sig", "cp1252"])
        )
        files.append(
            make_upload(
                content + rng.choice([b"", b"", b"\x81"]),
                rng.choice(["ledger", "edits"]),
                "file.CSV",
            )
        )
    json_payloads = [
        '[{"id": 12, "Amount": -1.5, "Needs Review": false, "Notes": null, "notes": "ignored"}, {}]',
        '[{"Transaction ID": "", "id": "a", "Tags": ""}, {"Transaction ID": " ", "id": "b"}]\n',
        '[{"id": 9007199254740993, "Amount": 1234567890123456.78, "Merchant": 12345678.5, "Notes": 12.50 }]',
        '[{"Amount": 1.00499999999999999999, "Notes": "a \\" 5, \\\\", "Tags": -0.0e+7}]',
        *(
            '[{"id":"9","Notes":"x"}],"other":1',
            '[{"id":"9"}],"value":[]',
            '[{"id": 01}]',
            "[{1: 2}]",
            '[{"id": 1.}]',
        ),
        *(
            "[]",
            "",
            "null",
            '{"id": "a"}',
            '[{"id": "a"}',
            '[{"id": "a"}] x',
            '[{"id": "a"},]',
            "[{'id': 'a'}]",
        ),
        *(
            '[{"id": "a"}, null]',
            '[{"id": "a"}, 5]',
            '[{"id": "a"}, []]',
            '[{"Amount": NaN}]',
            '[{"id": "a"}]}',
            '[""]',
        ),
    ]
    return files + [
        make_upload(text, "edits", name)
        for text in json_payloads
        for name in ("e.JSON", "e.json.txt", "json")
    ]


@pytest.fixture(scope="module", params=["realistic", "hostile"])
def folder(request, spark, sample_dir, tmp_path_factory):
    if request.param == "realistic":
        return sample_dir
    return write_tables(
        tmp_path_factory.mktemp("uploads"), uploaded_files=adversarial_uploads()
    )


def read_decoded_files(folder, file_kind):
    for file in (
        pq.read_table(f"{folder}/uploaded_files.parquet").sort_by("file_id").to_pylist()
    ):
        content = file["content"] or b""
        for encoding in (
            "utf-8-sig" if content.startswith(codecs.BOM_UTF8) else "utf-8",
            "cp1252",
            "latin-1",
        ):
            try:
                text = content.decode(encoding)
                break
            except UnicodeDecodeError:
                continue
        if file["file_kind"] == file_kind:
            yield file, encoding, text


def parse_header_and_records(text):
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    return header, records


def resolve_column_positions(header):
    positions = {name.strip().lower(): index for index, name in enumerate(header)}
    ranked_headers = {
        field: [name.lower() for name in (HEADERS[field], *ALIASES.get(field, ()))]
        for field in LEDGER_FIELDS
    }
    return {
        field: positions[name]
        for field in LEDGER_FIELDS
        for name in reversed(ranked_headers[field])
        if name in positions
    }


def test_ledger_records_match_reference(spark, folder):
    expected = []
    for file, _, text in read_decoded_files(folder, "ledger"):
        header, records = parse_header_and_records(text)
        positions = resolve_column_positions(header)
        if set(REQUIRED_FIELDS) <= set(positions):
            for record_no, record in enumerate(records, 1):
                by_position = dict(enumerate(record))
                expected.append(
                    (
                        file["file_id"],
                        record_no,
                        *(
                            by_position.get(positions.get(field)) or None
                            for field in LEDGER_FIELDS
                        ),
                    )
                )
    assert (
        values(
            ingest.import_ledger_files(spark, folder),
            "file_id",
            "record_no",
            *LEDGER_FIELDS,
        )
        == expected
    )


def test_ledger_file_audit_matches_reference(spark, folder):
    expected = []
    for file, encoding, text in read_decoded_files(folder, "ledger"):
        header, records = parse_header_and_records(text)
        positions = resolve_column_positions(header)
        ragged_count = sum(len(record) != len(header) for record in records)
        missing_fields = ",".join(
            field for field in REQUIRED_FIELDS if field not in positions
        )
        expected.append(
            (
                file["file_id"],
                file["household_id"],
                encoding,
                len(records),
                ragged_count,
                len(header) - len(positions),
                missing_fields,
            )
        )
    audit_df = ingest.upload_file_audit(spark, folder)
    assert values(audit_df, *audit_df.columns) == expected


def parse_edits(file_name, text):
    if file_name.lower().endswith(".csv"):
        header, records = parse_header_and_records(text)
        return [dict(zip(header, record + [None] * len(header))) for record in records]
    try:
        parsed = json.loads(text, parse_constant=int, parse_float=str, parse_int=str)
    except ValueError:
        return []
    if not (
        file_name.lower().endswith(".json")
        and isinstance(parsed, list)
        and all(isinstance(item, dict) for item in parsed)
    ):
        return []
    return [
        {
            key: value if isinstance(value, str | None) else json.dumps(value)
            for key, value in item.items()
        }
        for item in parsed
    ]


def test_edit_records_match_reference(spark, folder):
    expected = []
    for file, _, text in read_decoded_files(folder, "edits"):
        for record_no, record in enumerate(parse_edits(file["file_name"], text), 1):
            present_fields = [
                field for field in EDITABLE_FIELDS if HEADERS[field] in record
            ]
            field_values = [record.get(HEADERS[field]) for field in EDITABLE_FIELDS]
            expected.append(
                (
                    file["file_id"],
                    record_no,
                    record.get("Transaction ID") or record.get("id"),
                    present_fields,
                    *field_values,
                )
            )
    edits_df = upkeep.import_edit_files(Books(spark, folder)).rows
    assert (
        values(edits_df, "file_id", "record_no", "txn_id", "present", *EDITABLE_FIELDS)
        == expected
    )


def test_legacy_edit_records_match_reference(spark, folder):
    header_aliases = [
        "id,transaction id,transaction_id",
        "merchant_name,merchant",
        "category_id,category id",
        "notes",
    ]
    header_aliases += [
        "hide_from_reports,hide from reports",
        "needs_review,needs review",
    ]
    columns = ["txn_id", "merchant", "category_id", "notes", "hidden", "needs_review"]
    expected = []
    for file, _, text in (
        decoded
        for file_kind in ("ledger", "edits")
        for decoded in read_decoded_files(folder, file_kind)
    ):
        if not file["file_name"].lower().endswith(".csv"):
            continue
        header, records = parse_header_and_records(text)
        header_index = {
            name.strip().lower(): index for index, name in enumerate(header)
        }
        positions = [
            next(
                (
                    header_index[name]
                    for name in aliases.split(",")
                    if name in header_index
                ),
                None,
            )
            for aliases in header_aliases
        ]
        if None in (positions[0], positions[-1]):
            problem = "no_id_column" if positions[0] is None else "no_review_column"
            expected.append((file["file_id"], 0, problem, *[None] * 8))
            continue
        present_fields = ",".join(
            column
            for column, index in zip(columns[1:], positions[1:])
            if index is not None
        )
        for record_no, record in enumerate(records, 1):
            field_values = [
                dict(enumerate(record)).get(index) or None for index in positions
            ]
            to_push = bool((field_values[0] or "").strip()) and (
                field_values[-1] or ""
            ).strip().lower() in ("false", "0", "no", "n")
            expected.append(
                (
                    file["file_id"],
                    record_no,
                    None,
                    present_fields,
                    to_push,
                    *field_values,
                )
            )
    edits_df = ingest.import_older_edit_files(spark, folder)
    assert values(
        edits_df, "file_id", "record_no", "problem", "present", "to_push", *columns
    ) == sorted(expected)


def test_typed_edits_distinguish_cleared_from_missing_fields(spark, make_books):
    text = '[{"id": 7, "Needs Review": 1, "Notes": "", "Amount": 1e3, "Date": "1/2/24"}, {"id": "b"}]'
    edits_df = ingest.import_edit_files(
        spark, make_books(uploaded_files=[make_upload(text, "edits", "e.json")])
    )
    assert values(
        edits_df, "txn_id", "present", "txn_date", "amount", "notes", "needs_review"
    ) == [
        (
            "7",
            "txn_date,amount,notes,needs_review",
            date(2024, 1, 2),
            Decimal(1000),
            None,
            True,
        ),
        ("b", "", None, None, None, None),
    ]


def test_rejected_files_are_quarantined_and_extra_columns_preserved(make_books):
    books = make_books(
        uploaded_files=[
            make_upload(f"Receipt,{CORE_HEADER}\nr-1,a,b,c,d"),
            make_upload("Transaction ID,Amount\na,1"),
            make_upload("[{", "edits", "cut.json"),
            make_upload("id\na", "edits", "ids.txt"),
        ]
    )
    import_result = upkeep.import_ledger_files(books)
    assert values(import_result.rows, "user_columns.header", "user_columns.value") == [
        (["Receipt"], ["r-1"])
    ]
    assert import_result.figures == {"records": 1, "rejected_files": 1}
    assert values(
        books.stored("quarantine/ledger_files").read(), "missing_required"
    ) == ["txn_date,category"]

    assert upkeep.import_edit_files(books).figures == {"edits": 0, "rejected_files": 2}
    assert values(
        books.stored("quarantine/edit_files").read(), "file_name", "reason"
    ) == [
        ("cut.json", "not a valid JSON array of objects"),
        ("ids.txt", "neither a .csv nor a .json file"),
    ]
