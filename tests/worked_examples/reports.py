"""Worked examples for reports on accounts, tags and the review queue."""

from decimal import Decimal

from tests.support import categories, page, result, terms, txn
from tests.worked_examples.example import Example

EXAMPLES = {}


def _account(account_id, balance, type_name="cash", **columns):
    balance = balance and Decimal(balance)
    return {
        "account_id": account_id,
        "current_balance": balance,
        "account_type": {"name": type_name},
        **columns,
    }


EXAMPLES["net_worth_by_type"] = Example(
    {
        "account_records": [
            _account("1", "100.50"),
            _account(" 1", "999"),
            _account(" ", "-30", " cash"),
            _account(None, None),
            _account("2", "-500", None),
            _account("3", "7", include_in_net_worth=False),
            _account("3", "7"),
            _account("1", "7", include_balance_in_net_worth=False, household_id=2),
        ]
    },
    "type_key is_total account_count assets debts net_worth",
    [
        ("cash", False, 3, 100.5, 30, 70.5),
        ("(blank)", False, 1, 0, 500, -500),
        ("", True, 4, 100.5, 530, -429.5),
    ],
)

EXAMPLES["account_balance_history"] = Example(
    {
        "account_records": [
            _account("1 ", "100", subtype={"display": " Savings"}),
            _account("1", "999"),
        ],
        "export_pages": [
            page(
                [
                    result("a", date="2020-01-01", account={"id": "1"}),
                    result("no account id"),
                ],
                "full",
            ),
            page(
                [
                    result("a", date="2025-11-30", amount=50, account={"id": " 1"}),
                    result(
                        "b",
                        date="2026-01-01",
                        amount=-20,
                        account={"id": "1"},
                        hideFromReports=True,
                    ),
                    result("c", date="2026-01-31", amount=5, account={"id": "1"}),
                    result("d", date="2026-02-10", amount=-1, account={"id": "2"}),
                ],
                "full",
            ),
            page([result("other kind", date="2026-09-01", account={"id": "1"})]),
        ],
    },
    "account_id txn_month account_subtype txn_count inflow outflow closing_balance",
    [
        ("1", "2025-11", "Savings", 1, 50, 0, 115),
        ("1", "2025-12", "Savings", 0, 0, 0, 115),
        ("1", "2026-01", "Savings", 2, 5, 20, 100),
        ("1", "2026-02", "Savings", 0, 0, 0, 100),
        ("2", "2026-02", "(unmapped)", 1, 0, 1, None),
    ],
)

EXAMPLES["backlog_aging"] = Example(
    {
        "review_queue": [
            *(
                txn("t", txn_date=txn_date, needs_review="y")
                for txn_date in "10/1/26 9/30/26 8/31/26 8/30/26 7/2/26 7/1/26 9/30/25 9/29/25".split()
            ),
            txn(None, txn_date="someday", amount="ten", needs_review=None),
            txn(
                "t",
                txn_date=None,
                amount="4",
                account=" Checking",
                needs_review="maybe",
            ),
            txn("t", account=None, needs_review="y"),
            txn("reviewed"),
        ]
    },
    "account age_band row_count gross_amount oldest_date account_share",
    [
        ("Checking", "future", 1, 10, "2026-10-01", 0.1),
        ("Checking", "0-30", 2, 20, "2026-08-31", 0.2),
        ("Checking", "31-90", 2, 20, "2026-07-02", 0.2),
        ("Checking", "91-365", 2, 20, "2025-09-30", 0.2),
        ("Checking", "older", 1, 10, "2025-09-29", 0.1),
        ("Checking", "undated", 2, 4, None, 0.2),
        ("(blank)", "91-365", 1, 10, "2026-01-15", 1),
    ],
)

EXAMPLES["tag_detail"] = Example(
    {
        "ledger_rows": [
            txn(
                " a",
                tags="Work, WORK,trip",
                amount="-5",
                txn_date="2026-03-01",
                merchant="B",
            ),
            txn("b", tags="Work", amount="20", txn_date="2024-01-01", merchant="A"),
            txn("c", tags="Work", amount="-20", txn_date="2025-01-01", merchant="B"),
            txn("d", tags="Work", amount="ten", txn_date="2026-03-01", merchant=" "),
            txn("tie", tags="Work", amount="5", txn_date="2026-03-01", merchant="B"),
            txn("too old", tags="Work", txn_date="2023-12-31"),
            txn("untagged", tags=" , "),
        ]
    },
    "tag txn_id merchant amount pos_by_amount pos_by_merchant pos_by_date",
    [
        ("Work", " a", "B", -5, 3, 3, 1),
        ("Work", "b", "A", 20, 2, 2, 5),
        ("Work", "c", "B", -20, 1, 5, 4),
        ("Work", "d", "(blank)", 0, 5, 1, 3),
        ("Work", "tie", "B", 5, 4, 4, 2),
        ("trip", " a", "B", -5, 6, 6, 6),
    ],
)

EXAMPLES["review_filter_dry_run"] = Example(
    {
        "review_queue": [
            txn("a", merchant="Nothing", category=None),
            txn("a", merchant=" 50% OFF", category=None),
            txn(" a", account="Gold card"),
            txn("b", merchant="50% off", account="CARD"),
            txn("c", merchant="50 is off", category="Rent"),
            txn(None, merchant="50% off"),
            txn("quiet", category=None, household_id=2),
        ],
        "category_records": categories(Food=["Groceries"]),
        "term_lines": terms(
            merchants=["50% off", "#Nothing"],
            accounts=["card"],
            categories=["ren"],
            groups=["FOO", "unm"],
        ),
    },
    "household_id rows_scanned rows_selected merchant_hits account_hits category_hits group_hits",
    [(1, 6, 3, 2, 1, 1, 1), (2, 1, 0, 0, 0, 0, 0)],
)
