"""Tests for the caches and state that streams retain across micro-batches."""

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrameReader

from tallyhouse.sources.books import EDITS, LEDGER, PAGES
from tallyhouse.streaming.edits import start_editing
from tallyhouse.streaming.pulls import start_refresh
from tallyhouse.streaming.replay import replay_tables
from tests.support import edit, page, result, settings, txn, values


def test_ledger_buckets_are_listed_once_across_batches(make_books, monkeypatch):
    books = make_books(
        ledger_rows=[txn("a")],
        edit_rows=[edit("a", 1, merchant="Cafe"), edit("a", 2, notes="tea")],
    )
    loaded_paths = []
    original_load = DataFrameReader.load

    def spy_load(reader, path):
        loaded_paths.append(str(path))
        return original_load(reader, path)

    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    replay_tables(books, start_editing, {EDITS: "batch_id"}, batches=2)
    assert values(books.ledger(), "merchant", "notes") == [("Cafe", "tea")]
    assert sum(f"/{LEDGER}/v000001-full" in path for path in loaded_paths) == 1
    books.stored(LEDGER).replace(books.ledger().replace("Cafe", "Bar"))
    assert values(books.ledger(), "merchant") == ["Bar"]


def test_keyed_state_defaults_to_rocksdb_when_provider_is_unset(spark, make_books):
    books = make_books(
        ledger_rows=[txn("a", merchant="Old")], export_pages=[page([result("a")])]
    )
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with settings(spark, {provider_key: ""}):
        spark.conf.unset(provider_key)
        replay_tables(
            books,
            partial(start_refresh, keyed_state=True),
            {PAGES: "page_id"},
            batches=1,
        )
        assert spark.conf.get(provider_key, None) is None
    assert values(books.ledger(), "row_no", "merchant") == [(1, "Shop")]
    assert (
        "RocksDBStateStoreProvider"
        in Path(books.home, "checkpoints/refresh/offsets/0").read_text()
    )
