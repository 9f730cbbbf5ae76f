"""Generate a small edge-case dataset. All values are synthetic, and many are deliberately malformed.

Values are drawn from short lists, so ties, duplicates and key collisions are common. The data is also skewed:
one household, one transaction ID and one merchant each account for about a third of the rows.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

from tallyhouse.schema import EDITABLE_FIELDS
from tests.support import FIXED_NOW, categories, page, tags, terms, write_tables

BLANK_VALUES = [None, "", " ", "\t", "\xa0\n"]
MERCHANTS = [
    *(
        "Corner Shop",
        "corner shop",
        " Corner Shop\N{EM SPACE}",
        "Corner Shops",
        "Corner  Shop",
        "Streamly",
        "Total",
    ),
    *(
        "(blank)",
        "NA",
        "null",
        "nan",
        "50% Off",
        "Café Été",
        "CAFÉ ÉTÉ",
        "食堂",
        "🍕🍕🍕 Pizza",
        "\N{FULLWIDTH TILDE}Wave",
    ),
    *('Say "Hi", Ltd.', "back\\slash", "aaa", "aaaa", "ab"),
]
RAW_MERCHANT_NAMES = [
    "POS CORNER 12",
    "pos-corner #7",
    "STREAMLY*1",
    "1234",
    "Café 9",
    "TOTAL",
    " padded ",
]
ACCOUNTS = [
    "Checking",
    " Checking ",
    "checking",
    "Store Card",
    "Savings",
    "Total",
    "Ghost",
]
CATEGORIES = [
    *(
        "Groceries",
        " Groceries ",
        "groceries",
        "Streaming",
        "Fees",
        "Postage",
        "Transfer",
        "Transfer",
        "Books, Music",
    ),
    *(
        "Auto  Insurance",
        "Internal Fix",
        "Mystery",
        "Uncategorized",
        "Draft",
        "Vacation",
        "Dental",
    ),
]
TAGS = [
    "Work",
    "Work,work, WORK",
    "Trip, Work,,Trip",
    " , ,",
    "Été,ÉTÉ",
    "Total",
    "Nope",
    "Work ,\xa0Trip\t",
    "旅行",
]
NOTES = [
    "refund #12",
    "line\nbreak",
    "crlf\r\nbreak",
    'a "quote", a comma',
    "back\\",
    " padded ",
    "NA",
    "x" * 3000 + " REFUND",
]
AMOUNTS = [
    *(
        "-10",
        "-10.00",
        "-10.00",
        "10.00",
        "(10)",
        "-12.5",
        "-8",
        "($1,234.50)",
        "(-5)",
        "$-10",
        "1e1",
        "-1000e-2",
        "0",
    ),
    *(
        "-0.004",
        "-0.005",
        "-10.",
        "-.5",
        " -10\n",
        "( 10 )",
        "-900",
        "NaN",
        "--1",
        "1 0",
        "$(5)",
        "1e16",
        "(",
        "٣",
    ),
]
EDGE_CASE_DATES = [
    "2024-02-30",
    "pending",
    "1/2/69",
    "2026-1-2",
    "13/1/2026",
    "2026/01/02",
    "2026-01-02T00:00",
    "26-1-2",
]
BOOLEAN_STRINGS = [
    "True",
    "False",
    "False",
    "FALSE",
    "false",
    " y ",
    "N",
    "1",
    "0",
    "t",
    "maybe",
]


class _RandomRecordGenerator(random.Random):
    def text(self, choices: list[str], blank_rate: float = 0.08) -> str | None:
        return self.choice(BLANK_VALUES if self.random() < blank_rate else choices)

    def household(self) -> int:
        return self.choice([5_000_000_000, 5_000_000_000, 1, 1, 2, self.randint(3, 9)])

    def txn_id(self) -> str | None:
        number = self.randint(1, 150)
        return self.text(
            ["hot", "hot", f"t{number}", f"t{number}", f" t{number}\t", f"T{number}"],
            0.05,
        )

    def day(self) -> str | None:
        day = date(2026, 8, 31) - timedelta(
            days=self.choice([self.randint(0, 6), 30 * self.randint(0, 40)])
        )
        short_date = f"{day.month}/{day.day}/{day.year % 100}"
        return self.text(
            [f"{day}"] * 4
            + [f" {day} ", f"{day:%m/%d/%Y}", short_date, self.choice(EDGE_CASE_DATES)],
            0.04,
        )

    def cells(self) -> dict[str, Any]:
        return {
            "household_id": self.household(),
            "txn_id": self.txn_id(),
            "account": self.text(ACCOUNTS),
            "txn_date": self.day(),
            "merchant": self.text(MERCHANTS + ["Streamly"] * 10),
            "raw_name": self.text(RAW_MERCHANT_NAMES, 0.98),
            "amount": self.text(AMOUNTS + ["-10.00", "10"] * 4, 0.04),
            "category": self.text(CATEGORIES),
            "tags": self.text(TAGS, 0.4),
            "notes": self.text(NOTES, 0.7),
            "hidden": self.text(BOOLEAN_STRINGS),
            "needs_review": self.text(BOOLEAN_STRINGS),
        }

    def result(self) -> Any:
        cells = self.cells()
        fields = {
            "id": cells["txn_id"],
            "date": cells["txn_date"],
            "amount": self.choice([-10, -10.0, 2.675, 1e3, cells["amount"]]),
            "merchant": self.choice(
                [None, "flat", {"name": cells["merchant"]}, {"name": cells["merchant"]}]
            ),
            "merchantName": self.text(MERCHANTS),
            "plaidName": self.text(RAW_MERCHANT_NAMES, 0.5),
            "originalName": self.text(RAW_MERCHANT_NAMES),
            "category": {"name": cells["category"]},
            "account": {
                "displayName": cells["account"],
                "id": cells["account"] and f"a{len(cells['account']) % 6} ",
            },
            "tags": self.choice(
                [
                    None,
                    [],
                    [
                        {"name": "Work"},
                        None,
                        {"name": ""},
                        {"name": " "},
                        {},
                        {"name": "Trip"},
                    ],
                ]
            ),
            "notes": cells["notes"],
            "hideFromReports": self.choice([True, False, None]),
            "needsReview": self.choice([True, True, False, None, "yes", 1]),
            "surprise": [1, {"deep": None}],
        }
        partial_record = {
            name: value for name, value in fields.items() if self.random() > 0.04
        }
        return self.choices(
            [partial_record, {"id": "hot", "amount": -1, "date": "2026-01-01"}, None],
            [30, 15, 1],
        )[0]

    def page(self) -> dict[str, Any]:
        payload = {
            "totalCount": self.choice([0, 250, 900, None]),
            "results": [self.result() for _ in range(self.randint(0, 14))],
        }
        body = json.dumps({"allTransactions": payload})
        malformed_bodies = [
            None,
            "",
            "timed out",
            body[:-1],
            body + "x",
            '{"allTransactions":null}',
            '{"allTransactions":{"results":{}}}',
        ]
        return page(
            body if self.random() < 0.8 else self.choice(malformed_bodies),
            self.choice(["full", "unreviewed"]),
            household_id=self.household(),
            run_id=self.randint(1, 2),
            page_offset=self.choice([0, 0, 100, 200, 400, 800, 50, -100]),
            fetched_at=FIXED_NOW + timedelta(minutes=self.randint(0, 9)),
        )

    def edit(self) -> dict[str, Any]:
        cells = self.cells() | {"category_id": self.text(["c-1", " c-2 ", "NaN"])}
        present = self.sample(
            [*EDITABLE_FIELDS, "category_id", "merchant", None], self.randint(0, 5)
        )
        metadata = {
            "batch_id": cells["household_id"] * 10 + self.randint(0, 5),
            "submitted_at": FIXED_NOW,
            "present": present,
        }
        return {
            name: value
            for name, value in cells.items()
            if name not in ("account", "raw_name")
        } | metadata

    def ack(self, ack_id: int) -> dict[str, Any]:
        latency = timedelta(
            microseconds=self.choice(
                [-1, 0, 1_999, 60_000_000, 3_600_000_000, 3_600_000_001]
            )
        )
        return {
            "ack_id": ack_id,
            "edit_no": self.randint(1, 520),
            "acked_at": FIXED_NOW + latency,
            "ok": self.choice([True, True, False, None]),
        }

    def account_type(self) -> dict[str, Any] | None:
        fields = {
            "name": self.text(["loan", " loan ", "cash", "odd"]),
            "display": self.text(["Loans", " Cash "], 0.5),
            "group_key": self.text(
                ["other_asset", "LONG-term_debt", "tier2plan", "é_o'clock"], 0.5
            ),
        }
        return self.choice([fields, fields, fields, None])

    def account(self) -> dict[str, Any]:
        return {
            "household_id": self.household(),
            "account_id": self.text(["a1", " a1", "a2", "a3", "a4"], 0.3),
            "display_name": self.text(ACCOUNTS[:2] + ACCOUNTS[3:6]),
            "account_type": self.account_type(),
            "subtype": self.choice(
                [
                    None,
                    {"name": "plain", "display": self.text(["Plain", " Fancy "], 0.3)},
                ]
            ),
            "institution": self.choice([None, {"name": self.text(["Bank", "bank"])}]),
            "current_balance": self.choice(
                [None, Decimal("-5.25"), Decimal("100.00"), Decimal(0)]
            ),
            "include_in_net_worth": self.choice([True, True, None, False]),
            "include_balance_in_net_worth": self.choice([True, True, None, False]),
        }


def _generate_recurring_bills(rng: _RandomRecordGenerator) -> list[dict[str, Any]]:
    """Generate payment series for every cadence range and boundary, including lapsed series and price increases."""
    rows = []
    for interval_days in (0, 7, 9, 14, 30, 44, 45, 61, 73, 74, 91, 146, 182, 365):
        for inactive_days in (0, 2 * interval_days + 10, 400):
            day = date(2026, 8, 31) - timedelta(days=inactive_days)
            category = rng.choice(["Streaming", "Dental", "Groceries", "Fees"])
            for payment_index in range(rng.choice([4, 9, 16])):
                cells = {
                    "merchant": f"Bill {interval_days} {inactive_days}",
                    "txn_date": f"{day}",
                    "amount": rng.choice(["-100"] * 5 + ["-115", "-300"]),
                }
                rows.append(
                    {
                        "household_id": 2,
                        "txn_id": f"b{len(rows)}",
                        "category": category,
                        "needs_review": "no",
                        **cells,
                    }
                )
                day -= timedelta(
                    days=interval_days or (31 if payment_index % 3 == 2 else 0)
                )
    return rows


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Generate and write the edge-case tables for the given random seed."""
    rng = _RandomRecordGenerator(seed)
    ledger = [rng.cells() for _ in range(1500)] + _generate_recurring_bills(rng)
    ledger += [
        {"household_id": 77},
        {"household_id": 3, "txn_date": "1/2/68", "amount": "-1", "tags": "Work"},
    ]
    rng.shuffle(ledger)
    acks = [rng.ack(ack_id) for ack_id in range(800)]
    categories_by_group = {
        "Bank": ["Fees"],
        "Food": [" Groceries ", "Books, Music"],
        "Subscriptions": ["Streaming"],
        "Business": ["Fees", "Postage", "Postage"],
        "Business Travel ": ["Postage"],
        "Business Idle": [None],
        "Personal Travel": ["Vacation"],
        "Getting  Around": ["Auto  Insurance"],
        "health": ["Dental"],
        "Transfers": ["Transfer"],
        "Other": ["Internal Fix", "Uncategorized", " "],
        " ": ["Groceries"],
    }
    return write_tables(
        folder,
        ledger_rows=ledger,
        review_queue=[rng.cells() for _ in range(300)],
        export_pages=[rng.page() for _ in range(90)],
        edit_rows=[rng.edit() for _ in range(500)],
        delivery_acks=acks + rng.sample(acks, 60),
        id_requests=[
            {
                "household_id": rng.household(),
                "id_list": rng.text(
                    [f"{rng.txn_id()},;{rng.txn_id()}\N{EM SPACE}t3\nnope"]
                ),
            }
            for _ in range(60)
        ],
        account_records=[rng.account() for _ in range(70)],
        account_type_options=[{"account_type": rng.account_type()} for _ in range(8)],
        category_records=[
            *categories(**categories_by_group),
            {"category_name": "Draft"},
            {"category_name": "Fees", "category_id": " "},
        ],
        tag_records=[
            *tags("Work", "Trip", "work", " Été ", "ÉTÉ", "", "Total", "旅行", "WORK"),
            {"tag_name": "Trip"},
            {},
        ],
        term_lines=terms(
            merchants=[
                "# shops",
                "CORNER SHOP",
                "corner",
                "50%",
                "été",
                None,
                "食",
                "\\",
                " corner ",
                "a_",
            ],
            accounts=["\tstore", "# checking"],
            categories=["groceries", "insurance", "auto insurance", "FEES "],
            groups=["unmapped", "travel", "Subscriptions"],
            patterns=[
                "#12",
                "refund",
                "Refund",
                "refund",
                "work | ",
                ".*",
                "k\\",
                "",
                '"quote',
            ],
            recurring_groups=[
                "food",
                "# Other",
                "SUBSCRIPTIONS",
                "getting around",
                "Health",
                "Food",
                "Business",
                "unmapped",
                "yacht",
            ],
            recurring_categories=[
                "*insurance",
                "insurance*",
                "stream",
                "[f-g]*",
                "[!a-l]?s*",
                "d?ntal",
                "[ab]",
                "(bl",
            ],
        ),
    )
