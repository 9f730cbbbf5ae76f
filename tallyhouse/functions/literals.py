"""Helpers for literals and column references."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so it can be selected even if it contains dots or backticks, as user-supplied headers may."""
    return "`" + name.replace("`", "``") + "`"


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or dict, avoiding an expression tree with one node per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def null(data_type: str) -> Column:
    """Return a null literal of the given type."""
    return F.expr(f"cast(null as {data_type})")
