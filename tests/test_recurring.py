"""Tests for the recurring-spend analysis, using series whose results can be verified by hand."""

from datetime import date, timedelta
from itertools import accumulate

import pytest

from tallyhouse import EmptySelectionError, RecurringOptions, SetupError
from tallyhouse.jobs.reports import build_recurring_analysis, recurring_spend_report
from tests.support import categories, read_csv, terms, txn, values

LOOKUPS = {
    "category_records": categories(Subscriptions=["Streaming"], Family=["Lessons"]),
    "term_lines": terms(
        recurring_groups=["Yachts", "subscriptions", "Family"],
        recurring_categories=["stream*"],
    ),
}
ANCHOR_DATE = date(2024, 12, 15)


def make_monthly_transactions(
    merchant="Streamly", amounts=("-10",) * 11 + ("-12",), **overrides
):
    monthly_amounts = zip(range(1, 13), amounts)
    return [
        txn(
            "t",
            merchant=merchant,
            category="Streaming",
            txn_date=f"2024-{month}-15",
            amount=amount,
            **overrides,
        )
        for month, amount in monthly_amounts
    ]


def spaced(merchant, gap_days, idle=0, amounts=None):
    dates = [
        ANCHOR_DATE - timedelta(days=offset) for offset in accumulate([idle, *gap_days])
    ][::-1]
    charges = zip(dates, amounts or ["-10"] * len(dates))
    return [
        txn(
            "t", merchant=merchant, category="Lessons", txn_date=str(day), amount=amount
        )
        for day, amount in charges
    ]


@pytest.fixture
def analyse(make_books):
    return lambda rows, **options: build_recurring_analysis(
        make_books(ledger_rows=rows, **LOOKUPS), RecurringOptions(**options)
    )


@pytest.mark.parametrize(
    ("selection", "candidate_id"),
    [("groups", "Group | Subscriptions"), ("categories", "Category | Streaming")],
)
def test_detects_subscription_price_increase(make_books, selection, candidate_id):
    job = recurring_spend_report(
        make_books(ledger_rows=make_monthly_transactions(), **LOOKUPS),
        options=RecurringOptions(selection),
    )
    sheets = {
        name.removeprefix("recurring_spend/"): read_csv(output_dir)
        for name, output_dir in job.written.items()
    }
    assert {name: len(rows) for name, rows in sheets.items() if name != "summary"} == {
        "candidates": 1,
        "action_plan": 1,
        "group_summary": 1,
        "category_summary": 1,
        "monthly_trend": 12,
        "transactions": 12,
    }
    expected = {
        "candidate_id": f"Streamly | {candidate_id}",
        "cadence": "Monthly",
        "median_gap": "31.0",
        "gap_cv": "0.021",
        "mean_amount": "10.17",
        "amount_cv": "0.055",
        "stability": "Stable",
        "price_change": "0.2",
        "recent_average": "12.0",
        "estimated_annual": "122.0",
        "confidence": "97.6",
        "opportunity_score": "130.98",
        "status": "Active",
        "priority": "Watch",
        "optimization_type": "Price Increase Review",
    }
    assert {name: sheets["candidates"][0][name] for name in expected} == expected
    summary = {row["setting"]: row["value"] for row in sheets["summary"]}
    assert (summary["rows_analyzed"], summary["start_date"], summary["top"]) == (
        "12",
        "2021-12-15",
        "250",
    )
    assert summary["unmatched_terms"] == (
        "Yachts, Family" if selection == "groups" else ""
    )


def test_cadence_boundaries(analyse):
    cases = {
        "One-off": [],
        "Same-day cluster": [0, 0, 40],
        "Weekly": [8] * 3,
        "Frequent Monthly Spend": [9] * 3,
        "Biweekly or Semimonthly": [14] * 3,
        "Monthly": [40] * 3,
        "Every 2 Months": [73] * 3,
        "Quarterly": [74] * 3,
        "Semiannual": [182] * 3,
        "Annual": [365] * 2,
    }
    rows = [row for name, gap_days in cases.items() for row in spaced(name, gap_days)]
    rows += spaced("Every 44 Days", [44, 45], idle=400) + spaced(
        "Every 46 Days", [45, 46], idle=400
    )
    actual = values(
        analyse(rows, min_occurrences=1, min_months=1).scored, "merchant", "cadence"
    )
    assert len(actual) == len(cases) + 2
    assert all(merchant == cadence for merchant, cadence in actual)


def test_classification_at_exact_thresholds(analyse, either_size):
    rows = [
        *spaced("a", [130] * 3, amounts=["-8", "-12", "-8", "-12"]),
        *spaced("b", [130] * 3, idle=209, amounts=["-0.20", "-0.20", "-0.20", "-0.23"]),
        *spaced("c", [130] * 3, idle=210, amounts=["-6", "-14", "-14", "-6"]),
        *spaced("d", [130] * 3, idle=356, amounts=["-5.99", "-14", "-14", "-6"]),
    ]
    candidates_df = analyse(rows, min_confidence=0, min_annual_spend=0).candidates
    assert values(candidates_df, "merchant", "status", "stability", "action_code") == [
        ("a", "Active", "Stable", "check_price"),
        ("b", "Active", "Stable", "general_review"),
        ("c", "Watch", "Slightly Variable", "general_review"),
        ("d", "Possibly Ended", "Variable", "confirm_ended"),
    ]


def test_large_amounts_do_not_overflow(analyse):
    rows = spaced("a", [30] * 11, amounts=["-9999999999999999.99"] * 12)
    assert values(
        analyse(rows).candidates, "amount_cv", "price_change", "priority"
    ) == [(0, 0, "High")]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [("Big", 12), ("Streamly", 12)]),
        ({"top": 1}, [("Big", 12)]),
        ({"lookback_months": 3, "min_annual_spend": 1000}, [("Big", 4)]),
        ({"include_hidden": True, "min_confidence": 98}, [("Big", 12), ("Hidden", 12)]),
        ({"expense_sign": "positive"}, [("Refunds", 12)]),
        ({"min_occurrences": 13}, []),
    ],
)
def test_options_filter_candidates(analyse, options, expected):
    rows = make_monthly_transactions() + make_monthly_transactions("Big", ["-200"] * 12)
    rows += make_monthly_transactions(
        "Hidden", ["-9"] * 12, hidden="yes"
    ) + make_monthly_transactions("Refunds", ["9"] * 12)
    assert (
        values(analyse(rows, **options).candidates, "merchant", "txn_count") == expected
    )


def test_recent_months_and_amount_tolerance_options(analyse):
    candidates_df = analyse(
        make_monthly_transactions(), recent_months=2, amount_tolerance=0.03
    ).candidates
    assert values(candidates_df, "recent_average", "stability") == [
        (16.0, "Slightly Variable")
    ]


def test_anchor_date_is_computed_before_filtering(analyse):
    later_rows = [
        txn("pay", txn_date="2025-12-15", amount="1", hidden="yes"),
        txn("nil", txn_date="2030-01-01", amount="0"),
    ]
    assert values(
        analyse(make_monthly_transactions() + later_rows).scored, "idle_days", "status"
    ) == [(365, "Possibly Ended")]


def test_options_are_clamped_and_validated():
    options = RecurringOptions(
        lookback_months=99, recent_months=0, amount_tolerance=0, top=-1
    )
    assert (
        options.lookback_months,
        options.recent_months,
        options.amount_tolerance,
        options.top,
    ) == (36, 1, 0.01, 1)
    with pytest.raises(SetupError):
        RecurringOptions(expense_sign="minus")


def test_empty_selection_raises(make_books):
    books = make_books(
        ledger_rows=make_monthly_transactions(),
        category_records=LOOKUPS["category_records"],
    )
    with pytest.raises(EmptySelectionError, match="no term"):
        recurring_spend_report(books)
    with pytest.raises(EmptySelectionError, match="Yachts"):
        recurring_spend_report(books, terms=["Yachts"])
