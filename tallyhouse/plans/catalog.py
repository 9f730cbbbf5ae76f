"""Look up a built-in query by name and run it as a job."""

import inspect
from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import SetupError
from tallyhouse.jobs.outputs import JobResult, Outputs
from tallyhouse.plans import (
    audits,
    edits,
    ingest,
    insights,
    recurring,
    reports,
    review,
    streams,
)
from tallyhouse.sources.books import Books, Source

Query = Callable[[SparkSession, Source], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by function name."""
    return {
        name: function
        for module in (
            ingest,
            review,
            edits,
            reports,
            recurring,
            audits,
            insights,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(
    books: Books, *, name: str, file_format: Literal["csv", "json", "parquet"] = "csv"
) -> JobResult:
    """Run a built-in query against the current tables and write its result, without modifying any table.

    name: the query name, such as duplicate_charges or find_queue_drift
    file_format: the output file format
    """
    queries = get_all_queries()
    if name not in queries:
        raise SetupError(
            f"there is no query {name!r}; choose from {', '.join(queries)}"
        )
    result_df = queries[name](books.spark, books)
    with Outputs(books) as writer:
        writer.write(f"queries/{name}", result_df, file_format)
    return writer.result(result_df)
