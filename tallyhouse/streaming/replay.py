"""Backfill by replaying existing tables through a streaming query."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.runtime.scratch import new_scratch_dir
from tallyhouse.runtime.sizing import is_small
from tallyhouse.sources.books import Books
from tallyhouse.streaming.runner import StreamOptions

# Every state partition and bucket creates files, and that overhead would dominate the runtime of a small replay.
_SMALL_TABLE_OPTIONS = StreamOptions(state_partitions=4, buckets=4)


def _split_into_ranges(df: DataFrame, order: str, num_ranges: int) -> list[DataFrame]:
    """Split a DataFrame into ``num_ranges`` consecutive ranges of the ``order`` column."""
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(order), F.max(order)).first()
    )
    boundaries = [
        min_value + (max_value - min_value + 1) * i // num_ranges
        for i in range(num_ranges + 1)
    ]
    return [
        df.filter(f"{order} between {boundaries[i]} and {boundaries[i + 1] - 1}")
        for i in range(num_ranges)
    ]


def replay_tables(
    books: Books,
    start_query: Callable[..., StreamingQuery],
    order_cols: Mapping[str, str],
    batches: int = 3,
) -> None:
    """Replay whole tables in ``batches`` chunks, restarting the stream from its checkpoint for each chunk.

    ``order_cols`` maps each table to the column that defines its arrival order. Rows with equal values arrive together.
    """
    landing_dir = new_scratch_dir(books.spark)
    tables = {table: books.read(table) for table in order_cols}
    chunks_by_table = {
        table: _split_into_ranges(df, order_cols[table], batches)
        for table, df in tables.items()
    }
    options = (
        _SMALL_TABLE_OPTIONS if all(map(is_small, tables.values())) else StreamOptions()
    )
    for batch_index in range(batches):
        for table, chunks in chunks_by_table.items():
            chunks[batch_index].write.mode("append").parquet(f"{landing_dir}/{table}")
        start_query(books, landing=landing_dir, options=options).awaitTermination()
