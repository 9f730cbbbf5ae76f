"""Utilities for writing job outputs and collecting job metrics."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.operators.reports.sheets import Sheets, sort_sheets, split_sheets
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.sizing import estimate_partition_count
from tallyhouse.sources.books import Books
from tallyhouse.sources.formats import WriteObserver, unwatched

log = logging.getLogger("tallyhouse")

Aggregates = Mapping[str, Column | str]

_MAX_CONCURRENT_ACTIONS = 8


def _alias_aggregates(aggregates: Aggregates) -> list[Column]:
    return [
        (F.expr(agg) if isinstance(agg, str) else agg).alias(name)
        for name, agg in aggregates.items()
    ]


def count_by_value(column: str, values: Iterable[str]) -> dict[str, str]:
    """Build one aggregate per value, keyed by that value, counting the rows where ``column`` equals it."""
    return {value: f"count_if({column} = '{value}')" for value in values}


@dataclass(frozen=True)
class JobResult:
    """A job's main DataFrame, its metrics, and the directory of each output it wrote."""

    rows: DataFrame
    figures: Mapping[str, Any]
    written: Mapping[str, str]


class Outputs:
    """Context manager that runs writes and aggregations concurrently, so small ones do not leave the cluster idle.

    On exit, it waits for all actions and raises the first failure. The same instance can be re-entered
    for outputs that must be written after the earlier ones.
    """

    def __init__(self, books: Books, label: str | None = None):
        self.books = books
        self.label = label
        self.figures: dict[str, Any] = {}
        self.written: dict[str, str] = {}

    def __enter__(self) -> Self:
        self._pool = ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS)
        self._pending: list[tuple[dict[str, Any], Future]] = []
        self._cached: list[DataFrame] = []
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._pool.shutdown(cancel_futures=exc_type is not None)
        for df in self._cached:
            df.unpersist()
        if exc_type is None:
            for target, future in self._pending:
                target.update(future.result())

    def _start(
        self, target: dict[str, Any], action: Callable[[], Mapping[str, Any]]
    ) -> None:
        self._pending.append(
            (
                target,
                self._pool.submit(inheritable_thread_target(self.books.spark)(action)),
            )
        )

    def prepare(self, rows: DataFrame) -> Future[DataFrame]:
        """Materialize ``rows`` in the background, for an output that must be written after the others."""
        context = copy_context()
        return self._pool.submit(
            inheritable_thread_target(self.books.spark)(
                lambda: context.run(materialize, rows)
            )
        )

    def keep(self, rows: DataFrame, /, **aggregates: Column | str) -> DataFrame:
        """Materialize ``rows`` and record ``aggregates`` in the same pass. Distinct aggregates are not supported."""
        observation = Observation()
        materialized = materialize(
            rows.observe(observation, *_alias_aggregates(aggregates))
        )
        self.figures.update(observation.get)
        return materialized

    def _store(
        self,
        name: str,
        rows: DataFrame,
        write_fn: Callable[[WriteObserver], str],
        aggregates: Aggregates,
    ) -> None:
        observations = []

        def observe_metrics(df: DataFrame) -> DataFrame:
            observations.append(Observation())
            return df.observe(observations[0], *_alias_aggregates(aggregates))

        def run_write() -> dict[str, str]:
            output_dir = write_fn(observe_metrics if aggregates else unwatched)
            if observations:
                self.figures.update(observations[0].get)
            elif aggregates:
                # The write was skipped because this label was already committed, so compute the metrics directly.
                self.figures.update(
                    rows.agg(*_alias_aggregates(aggregates)).first().asDict()
                )
            return {name: output_dir}

        self._start(self.written, run_write)

    def write(
        self,
        name: str,
        rows: DataFrame,
        /,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **aggregates: Column | str,
    ) -> None:
        """Overwrite the output ``name`` with ``rows``, recording ``aggregates`` as in :meth:`keep`."""
        table = self.books.stored(name, file_format)
        self._store(
            name,
            rows,
            partial(table.replace, rows, self.label, partition_by),
            aggregates,
        )

    def patch(
        self,
        name: str,
        rows: DataFrame,
        /,
        file_format: str = "parquet",
        **aggregates: Column | str,
    ) -> None:
        """Write ``rows`` as an incremental patch to the output ``name``, recording ``aggregates`` as in :meth:`keep`."""
        self._store(
            name,
            rows,
            partial(self.books.stored(name, file_format).patch, rows, self.label),
            aggregates,
        )

    def write_report(self, report: str, /, **sheets: DataFrame) -> None:
        """Write each sheet of a report as its own CSV table."""
        for sheet, df in sheets.items():
            self.write(f"{report}/{sheet}", df, "csv")

    def write_sheets(
        self,
        report: str,
        report_df: DataFrame,
        sheets: Sheets,
        *,
        fold_keys: bool = True,
    ) -> None:
        """Sort a materialized long-format report once and write each sheet from its slice of the sorted rows.

        The sorted rows are cached because reading back a written table would not preserve order. Caching keeps
        the lineage, so Spark can recompute partitions if an executor is lost.
        """
        sorted_df = sort_sheets(
            report_df, estimate_partition_count(report_df), fold_keys=fold_keys
        ).persist()
        self._cached.append(sorted_df)
        sorted_df.count()
        self.write_report(report, **split_sheets(sorted_df, sheets))

    def measure(self, rows: DataFrame, /, **aggregates: Column | str) -> None:
        """Record aggregates (columns or SQL) that cannot be observed during a write. Runs a separate Spark job."""
        metrics_df = rows.agg(*_alias_aggregates(aggregates))
        self._start(self.figures, lambda: metrics_df.first().asDict())

    def result(self, rows: DataFrame, /, **extra_metrics: Any) -> JobResult:
        """Build the job result, adding any precomputed ``extra_metrics``."""
        self.figures.update(extra_metrics)
        log.info("wrote %s; %s", ", ".join(self.written) or "nothing", self.figures)
        return JobResult(rows, self.figures, self.written)
