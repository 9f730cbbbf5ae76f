"""Tests for reading standalone CSV files in multiple blocks. The malformed files are synthetic test data."""

import codecs
import csv
import io
import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse import MissingColumnsError, SetupError
from tallyhouse.jobs.loading import load_files, load_ledger_file
from tallyhouse.runtime import sizing
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources import csv_blocks, uploads
from tallyhouse.sources.books import EDITS, LEDGER
from tallyhouse.sources.files import FileSource
from tests.support import saved, settings, txn, values


def file_split_conf(max_partition_bytes):
    return {
        "spark.sql.files.maxPartitionBytes": max_partition_bytes,
        "spark.sql.files.maxPartitionNum": 16,
    }


def test_split_read_matches_whole_file_read_regardless_of_block_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_blocks, "BLOCK_LINES", 3)
    rng = random.Random(0)
    for i in range(150):
        text = "".join(
            rng.choices(
                [
                    "a",
                    "é",
                    "€",
                    " ",
                    "\\",
                    ",",
                    ",",
                    '"',
                    '"',
                    '""',
                    "\n",
                    "\r\n",
                    "\r",
                ],
                k=90,
            )
        )
        content = f"{rng.choice(['', 'h', '\r\n'])}h{text}".encode(
            rng.choice(["utf-8", "utf-8-sig", "cp1252"])
        )
        (tmp_path / f"odd name {i}%.csv").write_bytes(
            content + rng.choice([b"", b"", b"\n", b"\x81"])
        )
    for i, content in enumerate(
        (codecs.BOM_UTF8, b"\n\n", b'"', codecs.BOM_UTF8 + b'"a\nb"\nc')
    ):
        (tmp_path / f"{i}.csv").write_bytes(content)

    source = FileSource(spark, [tmp_path])
    columns = ("file_id", "record_no", "encoding", "record")
    decoded_df = uploads.decode_files(source.whole())
    expected_df = decoded_df.select(
        "*",
        F.posexplode(uploads.split_csv_records("text")).alias("record_no", "record"),
    )
    with settings(spark, file_split_conf(13)):
        files_df, records_df = source.split()
    assert values(records_df.join(files_df, "file_id"), *columns) == values(
        expected_df.filter("record_no > 0"), *columns
    )
    headers_df = expected_df.filter("record_no = 0").withColumn(
        "header", uploads.split_csv_fields(F.col("record"))
    )
    assert values(files_df.filter("size(header) > 0"), "file_id", "header") == values(
        headers_df, "file_id", "header"
    )
    assert files_df.count() == 154


def test_multi_household_load_preserves_order_and_detects_encoding_from_last_field(
    spark, make_books, tmp_path
):
    rng = random.Random(1)
    buffer = io.StringIO(newline="")
    notes = [
        'say "hi",\r\nthen\n\n1,go,home\n' * rng.randrange(40) for _ in range(300)
    ] + ["Ã©", "é"]
    records = [(i % 3, f"t{i}", "", "NA", "\\", note) for i, note in enumerate(notes)]
    csv.writer(buffer).writerows(
        [
            ("Household", "Transaction ID", "Date", "Amount", "Category", "Notes"),
            *records,
        ]
    )
    (tmp_path / "all.csv").write_bytes(buffer.getvalue().encode("cp1252"))
    books = make_books(ledger_rows=[txn("replaced"), txn("kept", household_id=7)])

    with settings(spark, file_split_conf(500)):
        job = load_ledger_file(books, path=str(tmp_path / "all.csv"), numbered=True)
    assert job.figures == {"records": 302, "households": 3}
    assert values(
        job.rows,
        "record_no",
        "pos",
        "household_id",
        "amount",
        "category",
        "notes",
        "user_columns",
    ) == [
        (i + 1, i // 3 + 1, i % 3, "NA", "\\", note or None, [])
        for i, note in enumerate(notes)
    ]
    ordered_txn_ids = [
        txn_id for _, txn_id in values(books.ledger(), "row_no", "txn_id")
    ]
    assert ordered_txn_ids == ["kept", *(record[1] for record in records)]


def test_failed_load_leaves_ledger_unchanged(make_books, tmp_path):
    books = make_books(ledger_rows=[txn("kept")])
    with pytest.raises(MissingColumnsError, match="txn_date, category"):
        load_ledger_file(
            books,
            path=saved(tmp_path / "loose" / "thin.csv", "Household,id,Amount\n1,a,1"),
        )
    with pytest.raises(SetupError, match="no household"):
        load_ledger_file(
            books,
            path=saved(
                tmp_path / "loose" / "all.csv",
                "Household,id,Date,Amount,Category\n1\nx",
            ),
        )
    with pytest.raises(SetupError, match="one file"):
        load_ledger_file(books, path=tmp_path / "loose")
    assert not books.stored(LEDGER).current()


def test_split_and_unsplit_edit_files_share_one_edit_number_sequence(
    spark, make_books, tmp_path
):
    books = make_books()
    saved(tmp_path / "5" / "a.json", '[{"id": "first", "Notes": null}]')
    saved(
        tmp_path / "5" / "b.CSV",
        "id,Tags\n" + "".join(f't{i},"x\ny"\n' for i in range(40)),
    )
    with settings(spark, file_split_conf(50)):
        load_files(books, table=EDITS, paths=[tmp_path / "5"])
    actual = [
        row[1:] for row in values(books.edits(), "edit_no", "txn_id", "present", "tags")
    ]
    assert actual == [
        ("first", ["notes"], None),
        *((f"t{i}", ["tags"], "x\ny") for i in range(40)),
    ]


def get_shuffle_partition_bytes(df):
    """Execute the query and return the size in bytes of each shuffle partition."""
    df.collect()
    sizes = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
            sizes += node.mapStats().get().bytesByPartitionId()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return sizes


@pytest.mark.parametrize("households", [1, 200])
def test_large_file_load_bounds_shuffle_partition_size(
    spark, make_books, tmp_path, monkeypatch, households
):
    rng = random.Random(2)
    partition_sizes = []
    original_write = DataFrameWriter.parquet
    txn_ids = [rng.randbytes(100).hex() for _ in range(2000)]
    csv_body = "".join(
        f"{i % households},{txn_id},,1,x\n" for i, txn_id in enumerate(txn_ids)
    )
    path = saved(
        tmp_path / "loose" / "all.csv", "Household,id,Date,Amount,Category\n" + csv_body
    )

    def write_with_shuffle_metrics(writer, *args, **kwargs):
        partition_sizes.extend(get_shuffle_partition_bytes(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_shuffle_metrics)
    monkeypatch.setattr(csv_blocks, "BLOCK_LINES", 10)
    monkeypatch.setattr(sizing, "_MOST_BYTES_PER_TASK", len(csv_body) // 16)
    with settings(
        spark, {"spark.sql.shuffle.partitions": 2, sizing.MAX_GROUP_ROWS: 100}
    ):
        loaded_df = materialize(
            load_ledger_file(make_books(), path=path, numbered=True).rows
        )
    expected = [
        (i + 1, i // households + 1, txn_id) for i, txn_id in enumerate(txn_ids)
    ]
    assert values(loaded_df, "record_no", "pos", "txn_id") == expected
    assert max(partition_sizes) < len(csv_body) / 5
