"""Worked examples for queries on the effects of applied and pending edits."""

from tests.support import ack, categories, edit, page, result, tags, txn, make_upload
from tests.worked_examples.example import Example

LOOKUPS = {
    "category_records": categories(Food=["Groceries"], Home=["Rent"]),
    "tag_records": tags("A", "B"),
}

EXAMPLES = {}

EXAMPLES["edit_outcome_counts"] = Example(
    {
        "ledger_rows": [txn("a"), txn(" a"), txn("b"), txn("absent", household_id=2)],
        "edit_rows": [
            edit("a", notes="superseded"),
            edit("b", notes="applied"),
            edit("absent", notes="unmatched"),
            edit("a ", batch_id=2, notes="applied"),
            edit("a", batch_id=2, amount="skipped"),
            edit("b", batch_id=2, notes="failed"),
            edit("b", batch_id=2, notes="unanswered"),
        ],
        "delivery_acks": [
            ack(1),
            ack(2, ok=False),
            ack(2),
            ack(3),
            ack(4),
            ack(4),
            ack(5),
            ack(6, ok=None),
            ack(99),
        ],
    },
    "batch_id edit_count skipped unanswered failed superseded unmatched applied rows_patched",
    [(1, 3, 0, 0, 0, 1, 1, 1, 1), (2, 4, 1, 1, 1, 0, 0, 1, 2)],
)

EXAMPLES["edit_change_log"] = Example(
    {
        **LOOKUPS,
        "ledger_rows": [
            txn("a", tags="A,B", notes=" "),
            txn(" a", tags="B,A", amount="ten", notes="old"),
        ],
        "edit_rows": [
            edit("a", category="Rent"),
            edit(
                "a",
                txn_date="1/15/26",
                amount="(10)",
                tags=" A, B,",
                notes=None,
                merchant="shop",
                hidden="no",
            ),
            edit("a", merchant="never delivered"),
        ],
        "delivery_acks": [ack(1), ack(2)],
    },
    "row_no field txn_id edit_no old_value new_value",
    [
        (1, "merchant", "a", 2, "Shop", "shop"),
        (2, "merchant", "a", 2, "Shop", "shop"),
        (2, "amount", "a", 2, "ten", "(10)"),
        (2, "tags", "a", 2, "B,A", " A, B,"),
        (2, "notes", "a", 2, "old", None),
    ],
)

EXAMPLES["edit_impact_on_totals"] = Example(
    {
        **LOOKUPS,
        "ledger_rows": [
            *map(txn, ("moved", "stays", "cleared")),
            txn("moved", hidden="y"),
            txn("mended", amount="x"),
        ],
        "edit_rows": [
            edit("moved", amount="-999"),
            edit("moved", txn_date="2025-12-31", category="Rent"),
            edit("moved", category="Unknown"),
            edit("mended", amount="3", category=None),
            edit("cleared", amount=""),
        ],
    },
    "txn_year group_name net_before net_after net_change",
    [
        (2025, "Home", 0, -20, -20),
        (2026, "Food", -40, -10, 30),
        (2026, "Unmapped", 0, 3, 3),
    ],
)

EXAMPLES["edit_conflicts"] = Example(
    {
        **LOOKUPS,
        "edit_rows": [
            edit("a", amount="(5)", merchant="Shop", notes="lost", tags="A,B"),
            edit(" a", amount="-5.00", merchant=None, tags="A, B"),
            edit("a", amount="-5", merchant=" ", tags="B,A"),
            edit("a", amount="invalid, so no winner"),
            edit("a", household_id=2, merchant="Elsewhere"),
        ],
    },
    "txn_id field edit_count value_count last_edit_no discarded",
    [
        ("a", "merchant", 3, 2, 3, False),
        ("a", "notes", 1, 1, 1, True),
        ("a", "tags", 3, 2, 3, False),
    ],
)

EXAMPLES["rebase_pending_edits"] = Example(
    {
        **LOOKUPS,
        "ledger_rows": [txn("a", merchant="Earlier copy"), txn("a"), txn("not pulled")],
        "export_pages": [
            page([result("a")], "full"),
            page([result("a", amount=-12.5, merchant={"name": "Store"})]),
        ],
        "edit_rows": [
            edit(
                "a",
                amount="($10)",
                category="Rent",
                txn_date="1/15/26",
                notes=" ",
                tags="",
            ),
            edit(" a", merchant="Boutique", category="Rent"),
            edit("not pulled", notes="hello"),
            edit("a", merchant="delivered"),
            edit("a", amount="invalid"),
        ],
        "delivery_acks": [ack(2, ok=False), ack(4)],
    },
    "edit_no field row_no page_id edit_value base_value remote_value verdict held",
    [
        (1, "amount", 2, 2, "($10)", "-10.00", "-12.5", "stale", False),
        (1, "category", 2, 2, "Rent", "Groceries", "Groceries", "send", False),
        (1, "txn_date", 2, 2, "1/15/26", "2026-01-15", "2026-01-15", "agreed", False),
        (1, "tags", 2, 2, None, None, None, "agreed", False),
        (2, "merchant", 2, 2, "Boutique", "Shop", "Store", "conflict", True),
        (2, "category", 2, 2, "Rent", "Groceries", "Groceries", "send", True),
        (3, "notes", 3, None, "hello", None, None, "unchecked", False),
    ],
)

EXAMPLES["next_edit_round"] = Example(
    {
        **LOOKUPS,
        "ledger_rows": [txn("a"), txn("b")],
        "edit_rows": [edit("a", merchant="Sent"), edit("b", merchant="Owed")],
        "delivery_acks": [ack(1), ack(3), ack(7)],
        "uploaded_files": [
            make_upload(
                "Transaction ID,Merchant,Tags,Needs Review\n a,Never sent,A,no\n,No id,,",
                "edits",
            ),
            make_upload("[{", "edits", "cut.json"),
            make_upload('[{"id": 5, "Category": "Rent"}]', "edits", "more.json"),
        ],
    },
    "round_no source_no record_no edit_no>7 txn_id state calls_owed stored_merchant",
    [
        (1, 1, 0, False, "a", "delivered", 0, "Sent"),
        (1, 2, 0, False, "b", "owed", 1, "Shop"),
        (2, 1, 1, True, "a", "owed", 3, "Sent"),
        (2, 1, 2, True, None, "rejected", 0, None),
        (2, 3, 1, True, "5", "owed", 1, None),
    ],
)
