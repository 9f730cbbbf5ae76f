"""Keep each transaction's ledger row in keyed streaming state so that micro-batches can avoid a full ledger scan.

Pruning by household does not help when a batch touches most households. Instead, each pulled transaction is looked up
by key in the state store, which returns its row number, arrival order and the other columns that an upsert preserves.

The state is populated from a second stream, into which every full and compacted ledger version is copied once. Only
later patches still need to be read, and ``StreamOptions.max_patches`` limits their number. This assumes that a patch
never changes a row's id. The stored ledger remains the source of truth: other jobs may patch or rewrite it between
batches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import null
from tallyhouse.functions.user_columns import USER_COLUMNS, USER_COLUMNS_TYPE
from tallyhouse.jobs.outputs import Outputs
from tallyhouse.operators.cleaning import conform_schema, get_stream_state_columns
from tallyhouse.operators.keyed import filter_rows_with_id
from tallyhouse.schema import (
    EDITABLE_FIELDS,
    HOUSEHOLD,
    STREAM_STATE_COLUMNS,
    TRANSACTION_KEYS,
    TXN_KEY,
)
from tallyhouse.sources.books import LEDGER, Books
from tallyhouse.sources.stored import VersionedTable, Version, without_notes

LEDGER_KEYS = "ledger_keys"

_STATE_COLUMN_TYPES = STREAM_STATE_COLUMNS | {
    "edited_by": f"struct<{','.join(f'{field}:bigint' for field in EDITABLE_FIELDS)}>",
    "unedited": f"struct<{','.join(f'{field}:string' for field in EDITABLE_FIELDS)}>",
    USER_COLUMNS: USER_COLUMNS_TYPE,
}

# Field order matters: the max entry wins, i.e. the latest full version, then the last row, then its latest write.
_ENTRY_FIELDS = {
    "base": "bigint",
    "row_no": "bigint",
    "version": "bigint",
} | _STATE_COLUMN_TYPES
_ENTRY_TYPE = f"struct<{','.join(f'{name}:{data_type}' for name, data_type in _ENTRY_FIELDS.items())}>"

# Sentinel key that matches no transaction. Its entry records the latest version fully loaded into the state.
_PROGRESS_KEY = (f"0L as {HOUSEHOLD}", f"'' as {TXN_KEY}")


def _build_entry(**fields: Column | int) -> Column:
    typed_fields = [
        F.lit(fields.get(name)).cast(data_type).alias(name)
        for name, data_type in _ENTRY_FIELDS.items()
    ]
    return F.struct(*typed_fields).alias("entry")


def _conform_to_ledger(df: DataFrame) -> DataFrame:
    return conform_schema(
        df, ["row_no", HOUSEHOLD, "txn_id"], LEDGER, get_stream_state_columns(df)
    )


def _load_ledger_version(ledger_table: VersionedTable, version: Version) -> DataFrame:
    return _conform_to_ledger(without_notes(ledger_table.load(version)))


def feed_state(books: Books) -> None:
    """Idempotently copy the keys of the ledger's full and compacted versions to the state stream's source table."""
    ledger_table = books.stored(LEDGER)
    keys_table = books.stored(LEDGER_KEYS)
    versions = [
        version for version in ledger_table.current() if version.kind != "patch"
    ]
    for version in versions:
        if not keys_table.find(completion_label := f"{version.number}-complete"):
            version_df, version_fields = _load_ledger_version(ledger_table, version), {
                "base": versions[0].number,
                "version": version.number,
            }
            state_cols = {
                name: F.col(name)
                for name in ("row_no", *_STATE_COLUMN_TYPES)
                if name in version_df.columns
            }
            keys_table.patch(
                filter_rows_with_id(version_df).select(
                    *TRANSACTION_KEYS, _build_entry(**version_fields, **state_cols)
                ),
                str(version.number),
            )
            keys_table.patch(
                books.spark.range(1)
                .selectExpr(*_PROGRESS_KEY)
                .select("*", _build_entry(**version_fields)),
                completion_label,
            )


def with_state_lookups(
    books: Books, stream_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Add one row per transaction to each micro-batch, with the state lookup result in the ``answer`` column."""
    schema = f"{HOUSEHOLD} bigint, {TXN_KEY} string, entry {_ENTRY_TYPE}"
    entries_df = books.spark.readStream.schema(schema).parquet(
        f"{books.stored(LEDGER_KEYS).folder}/*"
    )
    lookup_keys_df = transactions_df.select(*TRANSACTION_KEYS).union(
        stream_df.selectExpr(*_PROGRESS_KEY)
    )
    # In a streaming query this is the micro-batch timestamp, which stays the same when the batch is replayed.
    batch_timestamp = F.current_timestamp()
    state_df = (
        entries_df.withColumn("asked", null("timestamp"))
        .unionByName(
            lookup_keys_df.withColumns(
                {"entry": null(_ENTRY_TYPE), "asked": batch_timestamp}
            )
        )
        .groupBy(*TRANSACTION_KEYS)
        .agg(F.max("entry").alias("entry"), F.max("asked").alias("asked"))
    )
    requested_df = state_df.filter(F.col("asked") >= batch_timestamp)
    lookups_df = requested_df.select(
        HOUSEHOLD, F.struct(*TRANSACTION_KEYS, "entry").alias("answer")
    )
    return stream_df.unionByName(lookups_df, allowMissingColumns=True)


def drop_state_lookups(batch_df: DataFrame) -> DataFrame:
    """Remove the rows and column added by :func:`with_state_lookups` from a micro-batch."""
    return batch_df.filter("answer is null").drop("answer")


def get_ledger_from_state(writer: Outputs, batch_df: DataFrame) -> DataFrame | None:
    """Return pre-batch ledger rows without their data fields, including the last row of each transaction in the batch.

    Return None if the ledger was rewritten and the state has not caught up yet.
    """
    lookups_df = (
        batch_df.filter("answer.entry is not null")
        .select("answer.*")
        .select(*TRANSACTION_KEYS, "entry.*")
    )
    ledger_table = writer.books.stored(LEDGER)
    versions = ledger_table.current(before=writer.label)
    progress = lookups_df.filter(f"{TXN_KEY} = ''").select("base", "version").first()
    if progress is None or progress.base != versions[0].number:
        return None
    loaded_versions = [
        version for version in versions if version.number <= progress.version
    ]
    columns = {
        name
        for version in loaded_versions
        for name in _load_ledger_version(ledger_table, version).columns
    }
    rows_df = lookups_df.filter(f"{TXN_KEY} <> '' and base = {progress.base}")
    rows_df = rows_df.selectExpr(
        "row_no",
        HOUSEHOLD,
        f"{TXN_KEY} as txn_id",
        *(name for name in _STATE_COLUMN_TYPES if name in columns),
    )
    return _conform_to_ledger(
        ledger_table.combine(rows_df, versions[len(loaded_versions) :])
    )
