"""Data structure for a worked example."""

from collections.abc import Sequence
from typing import NamedTuple

from tests.support import Record


class Example(NamedTuple):
    """Input tables, the output columns to compare, and all expected rows, in any order.

    Write expected dates and timestamps as strings, and monetary amounts as plain numbers.
    """

    tables: dict[str, Sequence[Record]]
    columns: str
    rows: Sequence[tuple]
