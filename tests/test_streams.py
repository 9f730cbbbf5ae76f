"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.errors import SetupError
from tallyhouse.jobs.review import search_ledger
from tallyhouse.sources.books import ACKS, EDITS, LEDGER, PAGES
from tallyhouse.streaming import delivery, edits, pulls, series
from tallyhouse.streaming.runner import StreamOptions
from tests.support import (
    FIXED_NOW,
    ack,
    categories,
    edit,
    page,
    result,
    get_scan_row_counts,
    settings,
    terms,
    txn,
    user_column_sql,
    values,
    write_table,
)


class StreamHarness:
    """Write input files to a stream's landing directory and run it until all available data is processed."""

    def __init__(self, books, start, **kwargs):
        self.books = books
        self.start = start
        self.landing = Path(books.home).parent / "landing"
        self.arguments = {
            "options": StreamOptions(state_partitions=2, buckets=8)
        } | kwargs
        self.numbers = count()

    def land(self, table, *rows):
        write_table(self.landing / table / f"{next(self.numbers)}.parquet", table, rows)
        return self

    def run(self):
        self.start(
            self.books, landing=str(self.landing), **self.arguments
        ).awaitTermination()
        return self

    def crash_and_resume(self, *incomplete_tables):
        """Replay the last batch, simulating a crash before it committed or finished writing the given tables."""
        (commits_dir,) = Path(self.books.home).glob("checkpoints/*/commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()
        for table in incomplete_tables:
            Path(self.books.stored(table).current()[-1].folder, "_SUCCESS").unlink()
        return self.run()


def test_export_writes_each_record_exactly_once(make_books):
    books = make_books()
    stream = StreamHarness(
        books, pulls.start_export, options=StreamOptions(files_per_batch=1)
    )
    stream.land(
        PAGES, page([result("a"), result("b", needsReview=False)], "full", page_id=1)
    )
    stream.land(
        PAGES, page("timed out", "full", page_id=2), page([], "full", page_id=3)
    ).run().crash_and_resume()
    stream.land(PAGES, page([result("a")], "full", page_id=4)).run().crash_and_resume()
    assert values(pulls.read_export(books), "sink", "page_id", "txn_id", "body") == [
        ("ledger", 1, "a", None),
        ("ledger", 1, "b", None),
        ("ledger", 4, "a", None),
        ("quarantine", 2, None, "timed out"),
        ("queue", 1, "a", None),
        ("queue", 4, "a", None),
    ]


@pytest.mark.parametrize("keyed_state", [False, True], ids=["scanned", "keyed"])
def test_late_page_does_not_overwrite_newer_data(make_books, keyed_state):
    books = make_books(ledger_rows=[txn("a", receipt="r-1"), txn("kept")])
    stream = StreamHarness(books, pulls.start_refresh, keyed_state=keyed_state)
    stream.land(
        PAGES, page([result("a", amount=-9), result("new", amount=-9)], page_id=9)
    ).run()
    stream.crash_and_resume(pulls.REFRESH_COUNTS)
    stream.land(
        PAGES,
        page(
            [
                result("a", amount=-5),
                result("new", amount=-5),
                result("late", amount=-5),
            ],
            page_id=5,
        ),
    ).run()
    stream.crash_and_resume(LEDGER)
    assert values(
        books.ledger(), "row_no", "txn_id", "amount", user_column_sql("receipt")
    ) == [
        (1, "a", "-9", "r-1"),
        (2, "kept", "-10.00", None),
        (3, "new", "-9", None),
        (4, "late", "-5", None),
    ]
    counts = values(
        books.stored(pulls.REFRESH_COUNTS).read(), "batch", "updated", "appended"
    )
    assert counts == [("refresh-0", 1, 1), ("refresh-1", 0, 1)]


def test_queue_reflects_latest_run_per_household(make_books):
    books = make_books(
        review_queue=[
            txn("stale"),
            txn("emptied", household_id=2),
            txn("not pulled", household_id=3),
        ]
    )
    stream = StreamHarness(books, pulls.start_refresh)
    stream.land(
        PAGES,
        page([result("second")], page_id=4, run_id=2),
        page([], page_id=5, run_id=7, household_id=2),
    ).run()
    stream.land(
        PAGES,
        page([result("first")], page_id=3, run_id=2),
        page([result("older run")], page_id=6, run_id=1),
        page([result("older run")], page_id=7, run_id=6, household_id=2),
    ).run()
    assert [txn_id for _, txn_id in values(books.queue(), "queue_no", "txn_id")] == [
        "not pulled",
        "first",
        "second",
    ]


def test_patch_compaction_preserves_rows(make_books):
    books = make_books(
        ledger_rows=[txn("a"), txn("kept")],
        review_queue=[txn("emptied", household_id=2)],
    )
    stream = StreamHarness(
        books, pulls.start_refresh, options=StreamOptions(max_patches=1)
    )
    stream.land(
        PAGES,
        page([result("a", amount=-1)], page_id=1),
        page([], page_id=2, household_id=2),
    ).run()
    stream.land(
        PAGES, page([result("a", amount=-2)], page_id=3, run_id=2)
    ).run().crash_and_resume()
    assert [version.kind for version in books.stored(LEDGER).current()] == [
        "full",
        "folded",
    ]
    assert values(books.ledger(), "txn_id", "amount") == [
        ("a", "-2"),
        ("kept", "-10.00"),
    ]
    assert values(books.queue(), "txn_id", "amount") == [("a", "-2")]


def test_correction_retracts_previous_version_from_totals(make_books):
    books = make_books(category_records=categories(Food=["Groceries"]))
    stream = StreamHarness(books, pulls.start_group_net)
    columns = ("txn_year", "group_name", "txn_count", "net_amount")
    stream.land(
        PAGES, page([result("a", date="2020-01-01"), result("b")], page_id=2)
    ).run()
    assert values(pulls.read_group_net(books), *columns) == [
        (2020, "Food", 1, -10),
        (2026, "Food", 1, -10),
    ]
    stream.land(
        PAGES,
        page([result("a", category=None, amount=-3)], page_id=3),
        page([result("b", amount=-99)], page_id=1),
    ).run()
    stream.crash_and_resume(pulls.GROUP_TOTALS).crash_and_resume(
        pulls.COUNTED_TRANSACTIONS
    )
    assert values(pulls.read_group_net(books), *columns) == [
        (2026, "Food", 1, -10),
        (2026, "Unmapped", 1, -3),
    ]


@pytest.mark.parametrize("other_terms", [0, 120_000])
def test_staging_deduplicates_transactions(make_books, other_terms):
    filler_terms = [f"shop {number}" for number in range(other_terms)]
    books = make_books(
        term_lines=terms(merchants=["nothing", *filler_terms, " HOP ", "shop"])
    )
    stream = StreamHarness(books, pulls.start_staging)
    stream.land(
        PAGES,
        page(
            [
                result("a", amount=-1),
                result("a", amount=-2),
                result("b", needsReview=False),
            ],
            page_id=1,
        ),
    ).run()
    stream.land(
        PAGES, page([result(" a", amount=-3), result("b", amount=-4)], page_id=2)
    ).run().crash_and_resume()
    assert values(pulls.read_staged(books), "txn_key", "amount", "term") == [
        ("a", -1, "HOP"),
        ("b", -4, "HOP"),
    ]


def test_out_of_order_edit_batches_are_merged(make_books):
    books = make_books(ledger_rows=[txn("a", notes="old"), txn("b")])
    stream = StreamHarness(books, edits.start_editing)
    latest_edit = edit("a", batch_id=3, notes=None) | {"edit_no": 30}
    stream.land(
        EDITS, latest_edit, edit("b", batch_id=3, amount="ten") | {"edit_no": 31}
    ).run().crash_and_resume(LEDGER)
    stream.land(
        EDITS,
        edit("a", amount="-1"),
        edit("a", notes="early", merchant="Early"),
        latest_edit,
    ).run().crash_and_resume()
    assert values(
        books.ledger(), "txn_id", "notes", "merchant", "amount", "edits_applied"
    ) == [
        ("a", None, "Early", "-10.00", 2),
        ("b", None, "Shop", "-10.00", None),
    ]
    assert values(
        books.stored("quarantine/edits").read(), "edit_no", "reject_field"
    ) == [(31, "amount")]
    assert search_ledger(books, patterns=["early"]).figures["matches"] == 1


def test_edit_batch_split_across_micro_batches_loses_no_edits(make_books):
    books = make_books(ledger_rows=[txn("a", notes="old"), txn("b")])
    stream = StreamHarness(
        books, edits.start_editing, options=StreamOptions(files_per_batch=1)
    )
    stream.land(
        EDITS,
        edit("a", notes="superseded", amount="-1"),
        edit("b", merchant="First file"),
    )
    stream.land(EDITS, edit("a", amount="-2") | {"edit_no": 3}).run()
    assert values(
        books.ledger(), "txn_id", "notes", "merchant", "amount", "edits_applied"
    ) == [
        ("a", "old", "Shop", "-2", 1),
        ("b", None, "First file", "-10.00", 1),
    ]


@pytest.mark.parametrize(
    "table, start", [(PAGES, pulls.start_refresh), (EDITS, edits.start_editing)]
)
def test_batch_prunes_buckets_by_household(make_books, monkeypatch, table, start):
    def make_update(number):
        if table == PAGES:
            return page(
                [result("t0", amount=-number), result(f"new {number}")], page_id=number
            )
        return edit("t0", batch_id=number, amount=f"-{number}") | {"edit_no": number}

    books = make_books(
        ledger_rows=[txn(f"t{row % 25}", household_id=row // 25) for row in range(2000)]
    )
    stream = StreamHarness(books, start).land(table, make_update(1)).run()
    row_counts = []
    save = DataFrameWriter.save

    def spy_save(writer, path, **options):
        row_counts.extend(get_scan_row_counts(writer._df))
        save(writer, path, **options)

    for method in ("save", "parquet"):
        monkeypatch.setattr(DataFrameWriter, method, spy_save)
    stream.land(table, make_update(2)).run()
    assert 25 <= max(row_counts) <= 2000 / 4
    assert values(books.ledger().filter("amount = '-2'"), "household_id", "txn_id") == [
        (1, "t0")
    ]
    assert books.ledger().select("row_no").distinct().count() == 2000 + 2 * (
        table == PAGES
    )


def test_batch_spanning_all_buckets_prunes_row_groups_by_household(
    spark, make_books, scans
):
    books = make_books(
        ledger_rows=[
            txn(f"t{row % 100}", household_id=row // 100) for row in range(40_000)
        ]
    )
    stream = StreamHarness(books, pulls.start_refresh, options=StreamOptions(buckets=2))
    with settings(spark, {"parquet.block.row.count.limit": 100}):
        stream.land(PAGES, page([result("t0")], page_id=0)).run()
    scans.start()
    stream.land(
        PAGES,
        *(page([result("t0", amount=-2)], household_id=i) for i in range(0, 400, 20)),
    ).run()
    assert max(max(row_counts, default=0) for _, row_counts in scans.writes) == 20 * 100
    assert values(books.ledger().filter("amount = '-2'"), "row_no") == list(
        range(1, 40_000, 2_000)
    )


def test_keyed_state_avoids_ledger_scan_for_batch_spanning_all_households(
    make_books, scans
):
    books = make_books(
        ledger_rows=[
            txn(f"t{row % 100}", household_id=row // 100) for row in range(5_000)
        ]
    )
    options = StreamOptions(state_partitions=2, buckets=2)
    stream = StreamHarness(
        books, pulls.start_refresh, keyed_state=True, options=options
    )
    stream.land(PAGES, page([result("t1")], page_id=0)).run()
    scans.start()
    stream.land(
        PAGES, *(page([result("t0", amount=-2)], household_id=i) for i in range(50))
    ).run()
    # The largest scan is the micro-batch itself: its pages, their state lookup results, and the state's progress row.
    assert (
        max(max(row_counts, default=0) for _, row_counts in scans.writes) <= 2 * 50 + 1
    )
    assert values(books.ledger().filter("amount = '-2'"), "row_no") == list(
        range(1, 5_000, 100)
    )
    with pytest.raises(SetupError, match="keyed_state=True"):
        StreamHarness(books, pulls.start_refresh, options=options).run()


def test_keyed_state_tracks_compaction_and_external_ledger_writes(make_books):
    books = make_books(
        ledger_rows=[
            txn("a", receipt="first"),
            txn(" a", receipt="last"),
            txn("gone"),
            txn(None),
        ]
    )
    options = StreamOptions(state_partitions=2, buckets=2, max_patches=0)
    stream = StreamHarness(
        books, pulls.start_refresh, keyed_state=True, options=options
    )
    table = books.stored(LEDGER)

    def ingest_page(page_id, *txn_ids):
        stream.land(
            PAGES,
            page(
                [result(txn_id, amount=-page_id) for txn_id in txn_ids], page_id=page_id
            ),
        ).run()
        return values(
            books.ledger().filter("page_id is not null"),
            "row_no",
            "txn_id",
            "amount",
            user_column_sql("receipt"),
        )

    assert ingest_page(2, "a", "new") == [
        (2, "a", "-2", "last"),
        (5, "new", "-2", None),
    ]
    update_expr = "transform(user_columns, own -> struct(own.column_no, own.header, 'noted' as value))"
    table.patch(
        books.ledger()
        .filter("row_no = 2")
        .withColumn("user_columns", F.expr(update_expr))
    )
    stream.land(PAGES, page([result("new", amount=-1)], page_id=1))
    assert ingest_page(3, "a") == [(2, "a", "-3", "noted"), (5, "new", "-2", None)]
    table.replace(books.ledger().filter("row_no not in (2, 3)"))
    assert ingest_page(4, "a", "gone") == [
        (1, "a", "-4", "first"),
        (5, "new", "-2", None),
        (6, "gone", "-4", None),
    ]


def test_keyed_state_is_bypassed_until_synced_with_rewritten_ledger(make_books):
    books = make_books(ledger_rows=[txn("a"), txn("a"), txn("kept")])
    stream = StreamHarness(books, pulls.start_refresh, keyed_state=True)
    stream.land(PAGES, page([result("a", amount=-1)], page_id=1)).run()
    Path(books.stored(LEDGER).current()[-1].folder, "_SUCCESS").unlink()
    books.stored(LEDGER).replace(books.ledger().filter("row_no <> 2"))
    stream.crash_and_resume()
    assert values(books.ledger(), "row_no", "amount") == [(1, "-1"), (3, "-10.00")]


def test_keyed_state_initializes_from_empty_ledger(make_books):
    books = make_books()
    StreamHarness(books, pulls.start_refresh, keyed_state=True).land(
        PAGES, page([result("a")]), page("timed out")
    ).run()
    assert values(books.ledger(), "row_no", "txn_id") == [(1, "a")]


def test_deliveries_are_settled_once_and_only_pending_events_are_retained(make_books):
    books = make_books()
    stream = StreamHarness(books, delivery.start_delivery_matching)
    expected = [(1, "failed", 1, None), (2, "overdue", 0, None), (3, "confirmed", 1, 1)]

    def run_settlement(complete_until=None):
        outcomes_df = delivery.settle_deliveries(
            books, complete_until=complete_until
        ).rows
        pending_df = books.stored(delivery.SETTLEMENT).read().filter("outcome is null")
        return values(
            outcomes_df, "edit_no", "outcome", "timely_acks", "wait_ms"
        ), values(pending_df, "edit_no")

    stream.land(EDITS, edit("a"), edit("b")).land(
        ACKS, ack(3, seconds=7200.0019), ack(1, ok=False)
    ).run()
    stream.land(
        ACKS, ack(2, seconds=3601) | {"ack_id": 3}, ack(1, ok=False)
    ).run().crash_and_resume()
    assert run_settlement(FIXED_NOW + timedelta(minutes=30)) == ([], [1, 1, 2, 2, 3])
    assert run_settlement(FIXED_NOW + timedelta(minutes=90)) == (expected[:2], [3])

    later_edit = edit("c") | {
        "edit_no": 3,
        "submitted_at": FIXED_NOW + timedelta(hours=2),
    }
    stream.land(EDITS, edit("a"), later_edit).run()
    Path(
        books.stored(delivery.DELIVERY_OUTCOMES).current()[-1].folder, "_SUCCESS"
    ).unlink()
    assert run_settlement() == run_settlement() == (expected, [])
    assert not list(Path(books.home).glob("checkpoints/delivery/state"))


def test_series_tracking_survives_restarts_and_emits_only_changes(make_books):
    books = make_books()
    stream = StreamHarness(books, series.start_series_tracking)
    days = ["2026-01-01", "2026-02-01", "2026-03-02"]
    stream.land(
        LEDGER,
        *(
            txn("t", merchant=merchant, txn_date=day)
            for merchant in ("Gym", "Rent")
            for day in days
        ),
    ).run()
    stream.crash_and_resume()
    stream.land(
        LEDGER, txn("t", merchant="Gym", txn_date="2025-12-01", amount="-7", row_no=99)
    ).run().crash_and_resume()
    assert values(
        series.read_repeat_merchants(books),
        "merchant",
        "txn_count",
        "total_spend",
        "last_amount",
        "next_expected",
    ) == [
        ("Gym", 4, 37, 10, date(2026, 4, 2)),
        ("Rent", 3, 30, 10, date(2026, 4, 1)),
    ]
    last_patch_dir = books.stored(series.REPEAT_MERCHANTS).current()[-1].folder
    assert values(books.spark.read.parquet(last_patch_dir), "merchant") == ["Gym"]
