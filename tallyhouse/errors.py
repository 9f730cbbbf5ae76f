"""Exceptions for misconfigured jobs. Invalid rows are quarantined and never raise."""

from collections.abc import Sequence


class SetupError(ValueError):
    """Raised when a job's options or inputs cannot produce a meaningful result."""


class MissingColumnsError(SetupError):
    """Raised when an input lacks required columns. The message lists all missing columns."""

    def __init__(self, table: str, columns: Sequence[str]):
        super().__init__(f"{table} lacks the required columns: {', '.join(columns)}")
        self.table = table
        self.columns = tuple(columns)


class EmptySelectionError(SetupError):
    """Raised when no terms or ids are provided, or none of them match."""
