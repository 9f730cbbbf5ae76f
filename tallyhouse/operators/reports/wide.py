"""Pivot long-format tables into wide grids for spreadsheets.

Each household has its own merchants, and a large household has too many to give each one a table column.
A grid therefore stores its column names in header rows instead of in its schema, and is split into panels with a
bounded number of columns.
"""

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import SetupError
from tallyhouse.operators.keyed import look_up
from tallyhouse.operators.ordered import route_by_group_size, with_row_number
from tallyhouse.runtime.sizing import share, partitions_for_row_count
from tallyhouse.schema import HOUSEHOLD

MAX_TABLE_COLUMNS = 2_000

_GRID_KEY = [HOUSEHOLD, "grid"]
_PANEL_KEY = [*_GRID_KEY, "panel"]


def matrices_to_cells(matrices: DataFrame) -> DataFrame:
    """Convert count matrices to grid cells. The totals row has an empty ``row_key``, and row totals are in ``total``."""
    join_keys = [*_GRID_KEY, "row_key"]
    formatted = matrices.withColumnRenamed("matrix", "grid").withColumn(
        "value", F.expr("string(txn_count)")
    )
    cells = share(formatted.drop("txn_count"))
    row_totals = cells.filter("col_key = ''").selectExpr(
        *join_keys, "value as total", "'0' as zero"
    )
    return look_up(cells.filter("col_key <> ''"), row_totals, join_keys)


def trend_to_cells(trend: DataFrame) -> DataFrame:
    """Convert the monthly trend of recurring charges to grid cells."""
    return trend.selectExpr(
        HOUSEHOLD,
        "'monthly_trend' as grid",
        "pos as row_pos",
        "candidate_id as row_key",
        "txn_month as col_key",
        "string(spend) as value",
        "string(series_total) as total",
        "'0.00' as zero",
    )


def _build_lines_with_windows(cells: DataFrame, width: int) -> DataFrame:
    """Build each panel row's ``texts`` for grids that fit in one task. A column's first cell also emits its header."""
    grid_window = Window.partitionBy(*_GRID_KEY)
    column_window = grid_window.orderBy("col_key")
    is_first = F.rank().over(column_window) == F.row_number().over(column_window)
    window_exprs = {"place": F.dense_rank().over(column_window) - 1, "heads": is_first}
    indexed = cells.withColumns(window_exprs).withColumn(
        "last_place", F.max("place").over(grid_window)
    )
    row_cols = ["row_pos", "row_key", "total", "zero"]
    cell_struct = f"struct({', '.join(row_cols)}, value)"
    header_struct = "struct(0L as row_pos, string(null) as row_key, 'Total' as total, '' as zero, col_key as value)"
    inline_expr = f"inline(if(heads, array({cell_struct}, {header_struct}), array({cell_struct})))"
    indices_expr = (
        f"sequence((panel - 1) * {width}, least(panel * {width} - 1, last_place))"
    )
    values_expr = f"transform({indices_expr}, place -> coalesce(try_element_at(by_place, int(place)), zero))"
    return (
        indexed.selectExpr(
            *_GRID_KEY,
            f"place div {width} + 1 as panel",
            "place",
            "last_place",
            inline_expr,
        )
        .groupBy(*_PANEL_KEY, *row_cols, "last_place")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "value"))).alias(
                "by_place"
            )
        )
        .selectExpr(
            *_PANEL_KEY, "row_pos", "row_key", "total", f"{values_expr} as texts"
        )
    )


def _build_lines_with_joins(cells: DataFrame, width: int) -> DataFrame:
    """Build each panel row's ``texts`` for grids of any size."""
    col_positions = with_row_number(
        cells.select(*_GRID_KEY, "col_key").distinct(), _GRID_KEY, ["col_key"]
    )
    col_panels = share(
        col_positions.selectExpr(
            *_GRID_KEY, "col_key", f"(pos - 1) div {width} + 1 as panel"
        )
    )
    headers = col_panels.groupBy(*_PANEL_KEY).agg(
        F.sort_array(F.collect_list("col_key")).alias("names")
    )
    panel_rows = (
        look_up(cells, col_panels, [*_GRID_KEY, "col_key"])
        .groupBy(*_PANEL_KEY, "row_pos", "row_key", "total", "zero")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("col_key", "value"))).alias(
                "by_name"
            )
        )
    )
    values_expr = (
        "transform(names, name -> coalesce(try_element_at(by_name, name), zero))"
    )
    filled = look_up(panel_rows, headers, _PANEL_KEY).selectExpr(
        *_PANEL_KEY, "row_pos", "row_key", "total", f"{values_expr} as texts"
    )
    return filled.union(
        headers.selectExpr(*_PANEL_KEY, "0", "null", "'Total'", "names")
    )


def to_grids(cells: DataFrame, width: int = 40) -> DataFrame:
    """Pivot cells into zero-filled panels of up to ``width`` columns ``c1``, ``c2``, ...

    Row 0 of each panel is its header. A row is omitted from a panel in which it has only zeros, so the output
    scales with the number of cells rather than with rows times columns. ``total`` always covers the whole row.
    The cells of a grid that fits in one task are shuffled only once.
    """
    cells = share(cells)
    panel_rows = route_by_group_size(
        cells,
        _GRID_KEY,
        lambda df: _build_lines_with_windows(
            df.repartition(partitions_for_row_count(cells), *_GRID_KEY), width
        ),
        lambda df: _build_lines_with_joins(df, width),
    )
    return panel_rows.selectExpr(
        *panel_rows.columns[:-1],
        *[f"get(texts, {i}) as c{i + 1}" for i in range(width)],
    )


def pivot_to_table(cells: DataFrame) -> DataFrame:
    """Pivot the cells of one household's grid into a sorted table with a named, zero-filled column per key.

    A header that duplicates an earlier one, ignoring case, gets a numeric suffix (e.g. a merchant called "Total").
    """
    keys = sorted(
        row.col_key
        for row in cells.select("col_key").distinct().take(MAX_TABLE_COLUMNS + 1)
    )
    if len(keys) > MAX_TABLE_COLUMNS:
        raise SetupError(
            f"a table of more than {MAX_TABLE_COLUMNS} columns can only be written in panels"
        )
    pivoted = (
        cells.groupBy("row_pos", "zero", "row_key", "total")
        .pivot("col_key", keys)
        .agg(F.first("value"))
    )
    value_cols = [f"c{i}" for i in range(len(keys))]
    ordered = pivoted.toDF(*pivoted.columns[:4], *value_cols).orderBy("row_pos")
    filled = ordered.select(
        "row_key", "total", *[F.coalesce(column, "zero") for column in value_cols]
    )
    headers, header_counts = [], Counter()
    for header in ("Name", "Total", *keys):
        header_counts[header.lower()] += 1
        headers.append(
            header
            if header_counts[header.lower()] == 1
            else f"{header} ({header_counts[header.lower()]})"
        )
    return filled.toDF(*headers)
