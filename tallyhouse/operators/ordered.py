"""Skew-tolerant row numbers, lag/lead, totals and exact medians within groups.

A window function processes each group in a single task, and one household or merchant may account for a third of
a ledger. Groups are therefore counted first, and skewed ones are range-partitioned across many tasks. A row's
position is then its position within its partition plus its group's row count in all earlier partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.literals import ColumnOrName, as_column
from tallyhouse.operators.keyed import look_up
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.sizing import (
    MAX_GROUP_ROWS,
    repartition_for_windows,
    is_small,
    limit,
    required_shuffle_partitions,
    share,
)

Transform = Callable[[DataFrame], DataFrame]
Order = Sequence[ColumnOrName]

# Up to this rank, Spark pushes a row number filter down and prunes each group before the shuffle.
_MAX_RANK_PUSHDOWN = 1_000


def route_by_group_size(
    rows: DataFrame,
    by: Sequence[str],
    small_fn: Transform,
    skewed_fn: Transform,
    size: str = "count(*)",
) -> DataFrame:
    """Apply ``small_fn`` to groups whose ``size`` in rows fits in one task, and ``skewed_fn`` to the rest."""
    if is_small(rows):
        return small_fn(rows)
    rows = share(rows)
    group_sizes = rows.groupBy(*by).agg(F.expr(size).alias("_rows"))
    skewed_keys = materialize(
        group_sizes.filter(f"_rows > {limit(rows, MAX_GROUP_ROWS)}")
    )
    if skewed_keys.isEmpty():
        return small_fn(rows)
    if not by:
        return skewed_fn(rows)
    small_result = small_fn(rows.join(skewed_keys, list(by), "left_anti"))
    return small_result.unionByName(
        skewed_fn(rows.join(skewed_keys, list(by), "left_semi"))
    )


def _sort_into_ranges(
    rows: DataFrame, by: Sequence[str], order: Order, weight: ColumnOrName
) -> DataFrame:
    """Range-partition and sort rows, adding each group's weight in earlier partitions (``_before``) and its ``_total``.

    The sorted rows are materialized because range boundaries are sampled and could change on recomputation.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    num_partitions = required_shuffle_partitions(rows)
    sort_keys = [*by, *order]
    sorted_rows = (
        rows.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        if num_partitions
        else rows.orderBy(*sort_keys)
    )
    partitioned = materialize(sorted_rows.withColumns(position_columns))
    window = Window.partitionBy(*by)
    partition_offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(F.sum(weight).alias("_weight"), F.min("_slot").alias("_first_slot"))
        .withColumn(
            "_before",
            F.sum("_weight").over(window.orderBy("_range")) - F.col("_weight"),
        )
        .withColumn("_total", F.sum("_weight").over(window))
    )
    return partitioned.join(partition_offsets.drop("_weight"), [*by, "_range"])


def _number_small_groups(
    rows: DataFrame, by: Sequence[str], order: Order, output_col: str, size: str | None
) -> DataFrame:
    window = Window.partitionBy(*by)
    numbered = rows.withColumn(
        output_col, F.row_number().over(window.orderBy(*order)).cast("bigint")
    )
    return numbered.withColumn(size, F.count("*").over(window)) if size else numbered


def _number_skewed_groups(
    rows: DataFrame, by: Sequence[str], order: Order, output_col: str, size: str | None
) -> DataFrame:
    numbered = _sort_into_ranges(rows, by, order, F.lit(1)).withColumn(
        output_col, F.expr("_before + _slot - _first_slot + 1")
    )
    if size:
        numbered = numbered.withColumn(size, F.col("_total"))
    return numbered.drop("_range", "_slot", "_first_slot", "_before", "_total")


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: Order, output_col: str = "pos"
) -> DataFrame:
    """Number the rows of each group from 1. ``order`` must end with a tiebreaker that is unique within a group."""
    return route_by_group_size(
        rows,
        by,
        lambda df: _number_small_groups(
            repartition_for_windows(df, by), by, order, output_col, None
        ),
        lambda df: _number_skewed_groups(df, by, order, output_col, None),
    )


def with_row_numbers(
    rows: DataFrame, by: Sequence[str], key: Sequence[str], orders: Mapping[str, Order]
) -> DataFrame:
    """Add one row number per entry in ``orders``. The ``key`` columns must be non-null and uniquely identify a row.

    Groups are counted once, and small groups are shuffled once. For skewed groups only the ``key`` columns are
    sorted, so they must include every column used in ``orders``.
    """

    def handle_small(df: DataFrame) -> DataFrame:
        for output_col, order in orders.items():
            df = _number_small_groups(df, by, order, output_col, None)
        return df

    def handle_skewed(df: DataFrame) -> DataFrame:
        row_keys = df.select(*by, *key)
        for output_col, order in orders.items():
            row_keys = _number_skewed_groups(row_keys, by, order, output_col, None)
        return df.join(row_keys, [*by, *key])

    return route_by_group_size(rows, by, handle_small, handle_skewed)


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Order, n: int, output_col: str = "pos"
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1."""
    if n <= _MAX_RANK_PUSHDOWN:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return (
            rows.withColumn(output_col, rank)
            .filter(f"{output_col} <= {n}")
            .withColumn(output_col, F.col(output_col).cast("bigint"))
        )
    return with_row_number(rows, by, order, output_col).filter(f"{output_col} <= {n}")


def with_lag_lead(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    offsets: Mapping[str, tuple[str, int]],
    position: str = "pos",
    size: str | None = None,
) -> DataFrame:
    """Number each group's rows and add lag/lead columns.

    ``offsets`` maps each output column to its source column and row offset:
    -1 is the previous row and 1 the next. ``size`` names an optional column for the group's row count.
    """
    max_offset = max(abs(offset) for _, offset in offsets.values())
    block_size = max(limit(rows, MAX_GROUP_ROWS), max_offset)

    def add_offset_columns(
        df: DataFrame, partition_keys: Sequence[str], sort_keys: Order
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        return df.withColumns(
            {
                output_col: F.lead(source_col, offset).over(window)
                for output_col, (source_col, offset) in offsets.items()
            }
        )

    def handle_small(df: DataFrame) -> DataFrame:
        return _number_small_groups(
            add_offset_columns(df, by, order), by, order, position, size
        )

    def handle_skewed(df: DataFrame) -> DataFrame:
        # Replicate rows near a block boundary into the adjacent block so that lag/lead works across blocks.
        block_ids = F.expr(
            f"sequence(({position} - {max_offset}) div {block_size}, ({position} + {max_offset}) div {block_size})"
        )
        replicated = _number_skewed_groups(df, by, order, position, size).withColumn(
            "_block", F.explode(block_ids)
        )
        is_primary_block = f"_block = {position} div {block_size}"
        return (
            add_offset_columns(replicated, [*by, "_block"], [position])
            .filter(is_primary_block)
            .drop("_block")
        )

    return route_by_group_size(rows, by, handle_small, handle_skewed)


def with_group_totals(
    rows: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row."""

    def handle_small(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*by)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def handle_skewed(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*by).agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )
        return look_up(df, totals, by)

    return route_by_group_size(rows, by, handle_small, handle_skewed)


def aggregate_with_median(
    rows: DataFrame,
    by: Sequence[str],
    value: ColumnOrName,
    output_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group with ``aggregates`` and the exact median of ``value`` as a double.

    ``value`` must be non-null. Spark's built-in median holds all of a group's distinct values in memory, so skewed
    groups derive the median from cumulative counts of their range-partitioned values instead.
    """

    def handle_small(df: DataFrame) -> DataFrame:
        # Partial aggregation does not shrink the data for a median, so repartition these bounded groups first.
        return (
            df.repartition(*by)
            .groupBy(*by)
            .agg(F.median(value).alias(output_col), *aggregates)
        )

    def handle_skewed(df: DataFrame) -> DataFrame:
        value_counts = df.groupBy(*by, as_column(value).alias("_value")).agg(
            F.count("*").alias("_count")
        )
        running_count = F.sum("_count").over(
            Window.partitionBy(*by, "_range").orderBy("_value")
        )
        medians = (
            _sort_into_ranges(value_counts, by, ["_value"], "_count")
            .withColumn("_reached", F.col("_before") + running_count)
            .filter("2 * _reached >= _total and 2 * (_reached - _count) <= _total")
            .groupBy(*by)
            .agg(F.avg(F.col("_value").cast("double")).alias(output_col))
        )
        return (
            medians.join(df.groupBy(*by).agg(*aggregates), list(by))
            if aggregates
            else medians
        )

    return route_by_group_size(rows, by, handle_small, handle_skewed)


def max_or_zero(rows: DataFrame, column: str) -> Column:
    """Return a scalar subquery for the maximum of ``column``, or 0 if it has no values."""
    return rows.agg(F.coalesce(F.max(column), F.lit(0))).scalar()


def append_numbered(
    existing: DataFrame, new_rows: DataFrame, column: str, order: Order
) -> DataFrame:
    """Number ``new_rows`` in ``column``, starting above the maximum in ``existing`` and increasing in ``order``.

    The numbers have gaps between partitions, so no task depends on the row counts of the others. They are only stable
    once the result is written, so read from the written table afterwards.
    """
    row_number = max_or_zero(existing, column) + F.expr(
        "monotonically_increasing_id() + 1"
    )
    return new_rows.orderBy(*order).withColumn(column, row_number)
