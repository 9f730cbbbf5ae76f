"""Worked examples for the stages and output tables of the recurring-spend analysis."""

from tests.support import categories, terms, txn
from tests.worked_examples.example import Example

LOOKUPS = {
    "category_records": categories(
        Subscriptions=["Streaming", "Apps, games"],
        Daily=["Coffee", "Groceries", "Tax", "Misc"],
        Home=["Rent"],
    ),
    "term_lines": terms(
        recurring_groups=[
            "subscriptions",
            "# a comment",
            " DAILY",
            "Unmapped",
            "Travel",
        ]
    ),
}

# Exactly 91 days apart and ending on the anchor date, so cadence and recency get their maximum scores. With constant
# amounts, the confidence is 45 + 25 + 20 * 3 / 12 + 10 = 85, and the annual cost is four payments.
QUARTERLY_DATES = ("2025-12-30", "2026-03-31", "2026-06-30")


def _make_series(merchant, outflow, dates=QUARTERLY_DATES, **fields):
    fields = {
        "merchant": merchant,
        "amount": f"-{outflow}",
        "category": "Streaming",
    } | fields
    return [txn("t", txn_date=txn_date, **fields) for txn_date in dates]


# Opportunity scores: Big 400 * 0.85 = 340; Tiny and Twin 50.04 * 0.85 = 42.53; Beans (every 61 days) 1260 * 0.85 = 1071.
# Cheap costs 49.96 a year, which is below the threshold of 50.
CANDIDATE_TABLES = {
    **LOOKUPS,
    "ledger_rows": [
        *_make_series("Twin", "12.51", category="Apps, games", tags=" A,B "),
        *_make_series("Tiny", "12.51"),
        *_make_series("Big", 100),
        *_make_series(
            "Beans",
            210,
            ("2026-02-28", "2026-04-30", "2026-06-30"),
            category="Coffee",
            notes=" as written",
        ),
        *_make_series("Cheap", "12.49"),
        *_make_series("Landlord", 900, category="Rent"),
    ],
}

EXAMPLES = {}

EXAMPLES["payment_gaps"] = Example(
    {
        **LOOKUPS,
        "ledger_rows": [
            *_make_series("A", 12, ["2026-03-01"]),
            *_make_series(" A", 10, ["2023-03-01", "2026-03-01"]),
            *_make_series("A", 99, ["2023-02-28"]),
            *_make_series("A", 99, ["2026-01-01"], hidden="y"),
            *_make_series("a", 5, ["2026-02-01"]),
        ],
    },
    "row_no merchant payment_no gap_days flow_change",
    [
        (2, "A", 1, None, None),
        (1, "A", 2, 1096, 2),
        (3, "A", 3, 0, -2),
        (6, "a", 1, None, None),
    ],
)

EXAMPLES["selection_audit"] = Example(
    {
        "category_records": LOOKUPS["category_records"],
        "term_lines": terms(
            recurring_groups=["daily", "dai"],
            recurring_categories=["OFF", "[c-g]*", "?a", "# none", "t?x", "c%"],
        ),
        "ledger_rows": [
            *(
                txn("t", category=name)
                for name in ("Coffee", " Coffee", "Groceries", "Tax")
            ),
            txn("t", category="Misc", amount="5", household_id=2),
        ],
    },
    "household_id list_name line_no term matched_value txn_count",
    [
        (1, "recurring_groups", 1, "daily", "Daily", 4),
        (1, "recurring_groups", 2, "dai", "", 0),
        (1, "recurring_categories", 3, "OFF", "Coffee", 2),
        (1, "recurring_categories", 4, "[c-g]*", "Coffee", 2),
        (1, "recurring_categories", 4, "[c-g]*", "Groceries", 1),
        (1, "recurring_categories", 5, "?a", "", 0),
        (1, "recurring_categories", 7, "t?x", "Tax", 1),
        (1, "recurring_categories", 8, "c%", "", 0),
    ],
)

EXAMPLES["recurring_top_values"] = Example(
    {
        **LOOKUPS,
        "ledger_rows": [
            *_make_series("Mixed", 1, account=" ", category="Apps, games"),
            *(
                txn("t", merchant="Mixed", account=name, category="Streaming")
                for name in ("b", "B", "d")
            ),
            *(
                txn("t", merchant="Mixed", account="c", category=name)
                for name in ("Streaming", "Apps, games")
            ),
            *_make_series("Blanks", 1, account=None, category=None),
            txn("t", merchant="Blanks", account=None, category="Unlisted"),
            *_make_series("Two months", 1, ["2026-01-01", "2026-01-02", "2026-02-01"]),
        ],
    },
    "merchant top_categories top_accounts main_category category_focus",
    [
        ("Mixed", "Apps, games, Streaming", "c, B, b", "Apps", 0.5),
        ("Blanks", "Unlisted", "(blank)", "Unlisted", 0.75),
    ],
)

EXAMPLES["recurring_controllability"] = Example(
    {
        **LOOKUPS,
        "ledger_rows": [
            row
            for name in ("Apps, games", "Coffee", "Groceries", "Tax", "Misc", "Gas TAX")
            for row in _make_series(name, 1, category=name)
        ],
    },
    "merchant is_subscription is_negotiable is_shopping is_low_control category_score",
    [
        ("Apps, games", True, False, False, False, 1),
        ("Coffee", False, True, True, False, 1),
        ("Groceries", False, False, True, False, 0.85),
        ("Gas TAX", False, False, True, True, 0.85),
        ("Tax", False, False, False, True, 0.55),
        ("Misc", False, False, False, False, 0.75),
    ],
)

EXAMPLES["recurring_group_summary"] = Example(
    {
        **CANDIDATE_TABLES,
        "ledger_rows": [
            *CANDIDATE_TABLES["ledger_rows"],
            *(row for name in "ZYX" for row in _make_series(name, "12.50")),
        ],
    },
    "group_name pos candidates high_priority estimated_annual saving_25 opportunity_score mean_confidence "
    "top_merchants",
    [
        ("Daily", 1, 1, 1, 1260, 315, 1071, 85, "Beans"),
        ("Subscriptions", 2, 6, 0, 650.08, 162.52, 552.56, 85, "Big, Tiny, Twin, X, Y"),
    ],
)

EXAMPLES["recurring_category_summary"] = Example(
    {
        **CANDIDATE_TABLES,
        "ledger_rows": [
            *CANDIDATE_TABLES["ledger_rows"],
            *_make_series(
                "Twice a year",
                315,
                ("2025-06-29", "2025-12-29", "2026-06-30"),
                category="Misc",
            ),
        ],
    },
    "category pos merchants txn_count months_seen recent_average trailing_12 lookback_spend last_date",
    [
        ("Misc", 1, 1, 3, 3, 52.5, 630, 945, "2026-06-30"),
        ("Coffee", 2, 1, 3, 3, 105, 630, 630, "2026-06-30"),
        ("Streaming", 3, 2, 6, 3, 56.255, 337.53, 337.53, "2026-06-30"),
        ("Apps, games", 4, 1, 3, 3, 6.255, 37.53, 37.53, "2026-06-30"),
    ],
)

EXAMPLES["recurring_monthly_trend"] = Example(
    CANDIDATE_TABLES,
    "pos merchant series_total txn_month spend",
    [
        (*series, month, spend)
        for series, monthly_spend in {
            (1, "Beans", 630): (0, 210, 0, 210, 210),
            (2, "Big", 300): (100, 0, 100, 0, 100),
            (3, "Tiny", 37.53): (12.51, 0, 12.51, 0, 12.51),
            (4, "Twin", 37.53): (12.51, 0, 12.51, 0, 12.51),
        }.items()
        for month, spend in zip(
            ("2025-12", "2026-02", "2026-03", "2026-04", "2026-06"), monthly_spend
        )
    ],
)

EXAMPLES["recurring_transactions"] = Example(
    {
        **LOOKUPS,
        "ledger_rows": [
            *CANDIDATE_TABLES["ledger_rows"][:3],
            *CANDIDATE_TABLES["ledger_rows"][9:],
            *_make_series("Beans", 210, ["2026-06-30"], category="Misc"),
            *_make_series("Beans", 211, ["2026-06-30", "2025-12-29"], category="Misc"),
        ],
    },
    "pos row_no candidate_id amount tags notes",
    [
        (1, 14, "Beans | Group | Daily", -211, "(blank)", None),
        (2, 6, "Beans | Group | Daily", -210, "(blank)", " as written"),
        (3, 13, "Beans | Group | Daily", -210, "(blank)", None),
        (4, 5, "Beans | Group | Daily", -210, "(blank)", " as written"),
        (5, 4, "Beans | Group | Daily", -210, "(blank)", " as written"),
        (6, 15, "Beans | Group | Daily", -211, "(blank)", None),
        (7, 3, "Twin | Group | Subscriptions", -12.51, "A,B", None),
        (8, 2, "Twin | Group | Subscriptions", -12.51, "A,B", None),
        (9, 1, "Twin | Group | Subscriptions", -12.51, "A,B", None),
    ],
)

EXAMPLES["bill_calendar"] = Example(
    {
        **LOOKUPS,
        "ledger_rows": [
            *_make_series("Quarterly", 100),
            *_make_series(
                "Month end", "0.10", ("2025-09-30", "2025-12-31", "2026-03-31")
            ),
            *_make_series("Ended", 7, ("2025-01-01", "2025-02-01", "2025-03-01")),
            *_make_series("No rhythm", 7, ("2025-10-13", "2026-02-20", "2026-06-30")),
        ],
    },
    "merchant due_date cadence expected_amount needed_by_then",
    [
        ("Quarterly", "2026-09-30", "Quarterly", 100, 100.1),
        ("Month end", "2026-09-30", "Quarterly", 0.1, 100.1),
        ("Quarterly", "2026-12-30", "Quarterly", 100, 200.1),
        ("Month end", "2026-12-31", "Quarterly", 0.1, 200.2),
        ("Quarterly", "2027-03-30", "Quarterly", 100, 300.2),
        ("Month end", "2027-03-31", "Quarterly", 0.1, 300.3),
        ("Quarterly", "2027-06-30", "Quarterly", 100, 400.4),
        ("Month end", "2027-06-30", "Quarterly", 0.1, 400.4),
    ],
)
