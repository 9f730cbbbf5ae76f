"""Start streaming queries and pass their micro-batches to idempotent writers."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.conf import RuntimeConfig
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.jobs.outputs import Outputs, log
from tallyhouse.operators.cleaning import conform_schema, get_stream_state_columns
from tallyhouse.runtime.filesystem import list_names
from tallyhouse.runtime.scratch import materialize, scratch_scope
from tallyhouse.runtime.session import DEFAULTS
from tallyhouse.schema import HOUSEHOLD
from tallyhouse.sources.books import SCHEMAS, Books, order_column
from tallyhouse.sources.stored import Buckets

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_STREAM_START_LOCK = Lock()
_MAX_INLINE_HOUSEHOLDS = 20_000


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and table layout options for a streaming query.

    every: processing-time trigger interval, such as "1 minute"; if unset, process the available files and stop
    files_per_batch: maximum number of input files per micro-batch
    state_partitions: number of state store partitions, fixed at the first start; defaults to the shuffle partitions
    max_patches: number of patches a table may accumulate before they are compacted into one
    buckets: number of household buckets in the stored tables; a micro-batch reads only the buckets it affects
    """

    every: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None
    max_patches: int = 200
    buckets: int = 1024


def read_landing_stream(
    books: Books, landing: str, table: str, options: StreamOptions
) -> DataFrame:
    """Read the Parquet files in ``<landing>/<table>`` as a stream, using the table's declared schema."""
    reader = books.spark.readStream.schema(SCHEMAS[table])
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    return reader.parquet(f"{landing}/{table}")


def _checkpoint_path(books: Books, name: str) -> str:
    return f"{books.home}/checkpoints/{name}"


def has_stream_started(books: Books, name: str) -> bool:
    """Return whether the stream has checkpointed any offsets, after which its sources cannot change."""
    return bool(list_names(books.spark, f"{_checkpoint_path(books, name)}/offsets"))


def _apply_spark_conf(
    conf: RuntimeConfig, settings: Mapping[str, str | int | None]
) -> None:
    for key, value in settings.items():
        if value is None:
            conf.unset(key)
        else:
            conf.set(key, value)


def start(
    books: Books,
    name: str,
    writer: DataStreamWriter,
    options: StreamOptions,
    *,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query, storing its checkpoint alongside its output tables.

    With ``large_state``, use RocksDB unless the session already configures a state store provider. Spark's default
    provider keeps every key on the heap, copies them all for each micro-batch, and reloads them all after a restart.
    """
    query_writer = (
        writer.trigger(processingTime=options.every)
        if options.every
        else writer.trigger(availableNow=True)
    )
    query_writer = query_writer.option(
        "checkpointLocation", _checkpoint_path(books, name)
    )
    conf = books.spark.conf
    # A query copies the session config when it starts, so the overrides can be reverted before returning.
    with _STREAM_START_LOCK:
        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: options.state_partitions}
            if options.state_partitions
            else {}
        )
        if large_state and not conf.get(_STATE_STORE_PROVIDER_KEY, None):
            overrides[_STATE_STORE_PROVIDER_KEY] = DEFAULTS[_STATE_STORE_PROVIDER_KEY]
        original_conf = {key: conf.get(key, None) for key in overrides}
        try:
            _apply_spark_conf(conf, overrides)
            return query_writer.start()
        finally:
            _apply_spark_conf(conf, original_conf)


def _ensure_bucketed(books: Books, table: str, buckets: Buckets) -> None:
    """Rewrite a table by bucket unless it is already bucketed. This is the only time a stream scans all of it."""
    stored_table = books.by_bucket(buckets).stored(table)
    full_versions = [
        version for version in stored_table.current() if version.kind == "full"
    ]
    if (
        not full_versions
        or buckets.column not in stored_table.load(*full_versions).columns
    ):
        df = books.read(table, optional=True)
        stored_table.replace(
            conform_schema(
                df,
                [order_column(table), HOUSEHOLD, "txn_id"],
                table,
                get_stream_state_columns(df),
            )
        )


def get_high_water_mark(out: Outputs, table: str) -> DataFrame:
    """Return one row with the maximum of the table's order column before the current micro-batch.

    The high-water mark is persisted with the table version it covers, so only newer versions are scanned.
    """
    unfiltered_books = out.books.by_bucket(None)
    column = order_column(table)
    stored_table = unfiltered_books.stored(table)
    mark_table = unfiltered_books.stored(f"highest_{table}")
    versions = stored_table.current(before=out.label)
    mark_versions = mark_table.current()
    last_scanned = int(mark_versions[0].label) if mark_versions else 0
    if new_dfs := [
        stored_table.load(version).select(column)
        for version in versions
        if version.number > last_scanned
    ]:
        combined_df = reduce(
            DataFrame.union, [*new_dfs, *map(mark_table.load, mark_versions)]
        )
        mark_table.replace(
            combined_df.agg(F.max(column).alias(column)), str(versions[-1].number)
        )
    return mark_table.read()


def _get_affected_buckets(batch_df: DataFrame, buckets: Buckets) -> Buckets:
    """Return the buckets a micro-batch affects, plus its households if they can be inlined in a query plan."""
    household_buckets = (
        batch_df.select(HOUSEHOLD, buckets.of_row())
        .distinct()
        .take(_MAX_INLINE_HOUSEHOLDS + 1)
    )
    households = [household for household, _ in household_buckets]
    if len(household_buckets) > _MAX_INLINE_HOUSEHOLDS or None in households:
        return Buckets(
            buckets.count, batch_df.agg(F.collect_set(buckets.of_row())).first()[0]
        )
    return Buckets(
        buckets.count, {bucket for _, bucket in household_buckets}, households
    )


def start_batches(
    books: Books,
    name: str,
    stream: DataFrame,
    handle: Callable[[Outputs, DataFrame], None],
    options: StreamOptions,
    *,
    changes: Sequence[str] = (),
    keys: Mapping[str, Sequence[str]] | None = None,
    output_mode: str = "append",
    between_batches: Callable[[], None] = lambda: None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``handle`` with each micro-batch and an output writer labelled with the batch ID.

    Writes are idempotent: a write whose label is already stored is skipped. If ``handle`` also reads tables as they
    were ``before`` its label, a batch replayed after a crash performs exactly the missing writes. ``keys`` gives
    the key columns of the output tables whose patches are upserted rather than appended.

    The writer's ``books`` read only the buckets of the batch's households. ``changes`` lists the tables that the
    stream modifies (the ledger or the queue), which are bucketed before it starts. ``between_batches`` is called
    before the first batch and after every batch.
    """
    buckets = Buckets(options.buckets)
    for table in changes:
        _ensure_bucketed(books, table, buckets)
    between_batches()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(books.spark):
            materialized_df = materialize(batch_df, books.spark)
            with Outputs(
                books.by_bucket(_get_affected_buckets(materialized_df, buckets)),
                f"{name}-{batch_id}",
            ) as out:
                handle(out, materialized_df)
            for table in out.written:
                stored_table = books.by_bucket(buckets).stored(
                    table, keys=(keys or {}).get(table, ())
                )
                if (
                    sum(version.kind == "patch" for version in stored_table.current())
                    > options.max_patches
                ):
                    stored_table.fold()
            between_batches()
            log.info("%s: %s", out.label, out.figures)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(books, name, writer, options, large_state=large_state)
