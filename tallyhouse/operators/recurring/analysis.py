"""The recurring-spend pipeline, with each stage exposed as a DataFrame."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tallyhouse.operators.recurring import scoring, selection, series, views
from tallyhouse.operators.recurring.options import RecurringOptions
from tallyhouse.runtime.sizing import share
from tallyhouse.sources.terms import TermLine


@dataclass(eq=False)
class RecurringSpend:
    """Recurring-spend analysis with lazily built stages. ``keep`` is applied to stages with multiple consumers.

    Ids, tags and notes are only needed for transaction listings, so they are dropped unless ``with_cells`` is set. If
    ``known_anchors`` is provided, the ledger only needs to contain the rows within the lookback periods.
    """

    ledger: DataFrame
    categories: DataFrame
    lines: Sequence[TermLine]
    options: RecurringOptions = RecurringOptions()
    keep: Callable[[DataFrame], DataFrame] = share
    with_cells: bool = False
    known_anchors: DataFrame | None = None

    @cached_property
    def anchors(self) -> DataFrame:
        """Each household's row count and anchor (as-of) date."""
        return share(
            selection.get_anchor_dates(self.ledger)
            if self.known_anchors is None
            else self.known_anchors
        )

    @cached_property
    def selected(self) -> DataFrame:
        """The expenses to analyze, for use by a single consumer."""
        rows = selection.get_recent_expenses(
            self.ledger, self.categories, self.anchors, self.options, self.lines
        )
        return rows if self.with_cells else rows.select(*selection.EXPENSE_COLUMNS)

    @cached_property
    def expenses(self) -> DataFrame:
        """The expenses to analyze, with ``keep`` applied for reuse by multiple consumers."""
        return self.keep(self.selected)

    @cached_property
    def scored(self) -> DataFrame:
        """All series with their metrics, opportunity score and priority."""
        metrics = series.compute_series_metrics(self.expenses, self.options)
        classified = scoring.with_confidence(
            scoring.with_annual_spend(scoring.with_cadence(metrics)), self.options
        )
        enriched = series.with_top_values(classified, self.expenses, self.options)
        return scoring.with_opportunity_score(scoring.with_controllability(enriched))

    @cached_property
    def candidates(self) -> DataFrame:
        """Each household's ranked savings opportunities, with a recommended action."""
        return self.keep(
            scoring.with_recommended_action(
                scoring.rank_candidates(self.scored, self.options)
            )
        )

    @cached_property
    def candidate_rows(self) -> DataFrame:
        """The expense rows that belong to the candidate series."""
        return views.candidate_rows(self.expenses, self.candidates, self.options)

    @cached_property
    def run_summary(self) -> DataFrame:
        """Per-household counts of the records retained at each stage."""
        timing = series.compute_series_timing(self.expenses, self.options)
        return views.run_summary(
            self.anchors,
            self.expenses,
            timing,
            self.candidates,
            self.lines,
            self.options,
        )
