"""Configuration options for the recurring-spend analysis."""

from dataclasses import dataclass
from typing import Literal

from tallyhouse.errors import SetupError
from tallyhouse.schema import HOUSEHOLD

MAX_LOOKBACK_MONTHS = 36


@dataclass(frozen=True)
class RecurringOptions:
    """Filters and thresholds for detecting recurring charges. Out-of-range periods, counts and tolerances are clamped.

    selection: filter expenses by group name, or by category terms with wildcards
    lookback_months: months of history before a household's latest transaction, at most 36
    recent_months: length of the recent period, in months
    min_occurrences: minimum number of payments in a series
    min_months: minimum number of distinct months in a series
    min_confidence: minimum confidence score to report, from 0 to 100
    min_annual_spend: minimum estimated annual cost to report
    amount_tolerance: maximum relative variation for an amount to be classified as stable
    expense_sign: sign of the amount that indicates an expense
    include_hidden: whether to include rows that are hidden from reports
    top: maximum number of charges to report per household
    """

    selection: Literal["groups", "categories"] = "groups"
    lookback_months: int = MAX_LOOKBACK_MONTHS
    recent_months: int = 6
    min_occurrences: int = 3
    min_months: int = 3
    min_confidence: float = 45.0
    min_annual_spend: float = 50.0
    amount_tolerance: float = 0.20
    expense_sign: Literal["negative", "positive"] = "negative"
    include_hidden: bool = False
    top: int = 250

    def __post_init__(self) -> None:
        if self.selection not in ("groups", "categories"):
            raise SetupError(
                f"selection must be 'groups' or 'categories', not {self.selection!r}"
            )
        if self.expense_sign not in ("negative", "positive"):
            raise SetupError(
                f"expense_sign must be 'negative' or 'positive', not {self.expense_sign!r}"
            )
        for name in (
            "lookback_months",
            "recent_months",
            "min_occurrences",
            "min_months",
            "top",
        ):
            object.__setattr__(self, name, max(int(getattr(self, name)), 1))
        object.__setattr__(
            self, "lookback_months", min(self.lookback_months, MAX_LOOKBACK_MONTHS)
        )
        object.__setattr__(
            self, "amount_tolerance", max(float(self.amount_tolerance), 0.01)
        )

    @property
    def selected_column(self) -> str:
        """The column that the terms are matched against."""
        return "group_name" if self.selection == "groups" else "category"

    @property
    def selection_type(self) -> str:
        """The display label for the selection mode in reports."""
        return "Group" if self.selection == "groups" else "Category"

    @property
    def term_list(self) -> str:
        """The name of the term list used to select expenses."""
        return f"recurring_{self.selection}"

    @property
    def series_key(self) -> list[str]:
        """The grouping key columns that identify a series."""
        return [HOUSEHOLD, "merchant", self.selected_column]
