"""Tallyhouse: Apache Spark bookkeeping jobs for the transaction ledgers of many households."""

from tallyhouse.errors import EmptySelectionError, MissingColumnsError, SetupError
from tallyhouse.jobs.outputs import JobResult
from tallyhouse.operators.recurring.options import RecurringOptions
from tallyhouse.runtime.session import build_session
from tallyhouse.sources.books import Books

__all__ = [
    "Books",
    "EmptySelectionError",
    "JobResult",
    "MissingColumnsError",
    "RecurringOptions",
    "SetupError",
    "build_session",
]
