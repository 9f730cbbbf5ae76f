"""Size checks for choosing between a simple query plan and a skew-resistant one.

Both plans return the same rows. The checks only read the plan and a few file footers, and trigger no Spark job.
"""

from collections.abc import Sequence
from math import inf
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.runtime.filesystem import count_parquet_rows
from tallyhouse.runtime.scratch import materialize

SMALL_INPUT_BYTES = "spark.tallyhouse.smallInputBytes"
MAX_GROUP_ROWS = "spark.tallyhouse.maxGroupRows"
MAX_INLINE_ROWS = "spark.tallyhouse.maxInlineRows"

DEFAULT_LIMITS = {
    SMALL_INPUT_BYTES: 8 * 2**20,
    MAX_GROUP_ROWS: 250_000,
    MAX_INLINE_ROWS: 1_000,
}

_BYTES_WORTH_A_TASK = 192 * 2**10
_MOST_BYTES_PER_TASK = 32 * 2**20
_LEAST_BYTES_PER_TASK = 2**10
_MAX_FOOTERS = 64
_MAX_KNOWN_INPUTS = 10_000

_row_count_cache: dict[tuple[int, int], float] = {}


def limit(rows: DataFrame, config_key: str) -> int:
    """Return the limit configured for ``config_key`` in the session of ``rows``, or its default."""
    return int(rows.sparkSession.conf.get(config_key, str(DEFAULT_LIMITS[config_key])))


def _inputs(rows: DataFrame) -> list[Any]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _bytes(plan: Any) -> int:
    """Return the plan's estimated size in bytes. Spark reports an unknown size as a very large value."""
    return int(str(plan.stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest input of ``rows``."""
    return max(map(_bytes, _inputs(rows)))


def _estimate_max_rows(rows: DataFrame, source: Any, size: int) -> float:
    """Estimate an upper bound on the row count of ``source``.

    Compression makes file size unreliable for Parquet, so its footers are read. Other sources assume one byte per row.
    """
    if source.nodeName() != "LogicalRelation":
        return size
    relation = source.relation()
    if (cache_key := (relation.hashCode(), size)) not in _row_count_cache:
        if len(_row_count_cache) >= _MAX_KNOWN_INPUTS:
            _row_count_cache.clear()
        if relation.toString() != "parquet":
            return size
        paths = relation.inputFiles()
        _row_count_cache[cache_key] = (
            count_parquet_rows(rows.sparkSession, paths)
            if len(paths) <= _MAX_FOOTERS
            else inf
        )
    return _row_count_cache.get(cache_key, inf)


def is_small(rows: DataFrame) -> bool:
    """Return whether each input, and therefore any single group, fits in one task by both bytes and row count."""
    max_bytes = limit(rows, SMALL_INPUT_BYTES)
    max_rows = limit(rows, MAX_GROUP_ROWS)
    input_sizes = ((source, _bytes(source)) for source in _inputs(rows))
    return all(
        size < max_bytes and _estimate_max_rows(rows, source, size) <= max_rows
        for source, size in input_sizes
    )


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the auto-broadcast join threshold, in bytes, for the session of ``rows``."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the auto-broadcast join threshold."""
    return _bytes(
        rows._jdf.queryExecution().optimizedPlan()
    ) <= get_broadcast_threshold(rows)


def is_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a plain scan, so that reading it again requires no recomputation."""
    return rows._jdf.queryExecution().analyzed().children().isEmpty()


def is_bucketed_by(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``rows`` is a scan or projection of a table bucketed by exactly these keys."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "SubqueryAlias"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or plan.catalogTable().isEmpty():
        return False
    bucket_spec = plan.catalogTable().get().bucketSpec()
    return bucket_spec.isDefined() and bucket_spec.get().bucketColumnNames().mkString(
        ","
    ) == ",".join(keys)


def share(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless it is a plain scan or small enough to recompute."""
    return rows if is_scan(rows) or is_small(rows) else materialize(rows)


def repartition_small_table(table: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a table that is too small for its scan to split, so that parsing it uses every core."""
    size = input_bytes(table)
    num_partitions = min(
        table.sparkSession.sparkContext.defaultParallelism, size // _BYTES_WORTH_A_TASK
    )
    if (
        num_partitions < 2
        or size >= limit(table, SMALL_INPUT_BYTES)
        or len(table.inputFiles()) * 2 > num_partitions
    ):
        return table
    return table.repartition(num_partitions, unique_column)


def estimate_partition_count(table: DataFrame) -> int:
    """Estimate a stored table's partition count: enough to keep the cores busy, or more if its size requires it."""
    size = input_bytes(table)
    parallelism = min(
        table.sparkSession.sparkContext.defaultParallelism, size // _BYTES_WORTH_A_TASK
    )
    return max(parallelism, size // _MOST_BYTES_PER_TASK + 1)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``rows``, regardless of data size."""
    return rows.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()


def required_shuffle_partitions(rows: DataFrame) -> int | None:
    """Return the partition count needed to shuffle the input files of ``rows``, or None if the session's is enough.

    Adaptive query execution coalesces the small partitions of a window or a sort, but never splits the large ones.
    """
    size = max(
        (
            _bytes(source)
            for source in _inputs(rows)
            if source.nodeName() == "LogicalRelation"
        ),
        default=0,
    )
    num_partitions = size // _MOST_BYTES_PER_TASK + 1
    return num_partitions if num_partitions > get_shuffle_partitions(rows) else None


def repartition_for_windows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition for windows over bounded groups, so that partition size does not grow with the number of groups."""
    num_partitions = required_shuffle_partitions(rows) if keys else None
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def partitions_for_row_count(table: DataFrame, size: str = "count(*)") -> int:
    """Return a partition count that bounds a stored table's rows per partition. ``size`` is the row count expression.

    Unlike the checks above, this triggers a Spark job if the table is large.
    """
    if is_small(table):
        return estimate_partition_count(table)
    num_partitions = (table.selectExpr(size).first()[0] or 0) // limit(
        table, MAX_GROUP_ROWS
    ) + 1
    return max(
        estimate_partition_count(table),
        min(num_partitions, input_bytes(table) // _LEAST_BYTES_PER_TASK),
    )


def materialize_partitioned(rows: DataFrame, column: str) -> DataFrame:
    """Materialize rows that will be read once per value of ``column``, partitioning by it if the input is large."""
    return materialize(rows, partition_by=() if is_small(rows) else [column])
