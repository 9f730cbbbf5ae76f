"""Worked examples for audits of the ledger, pulls and individual charges."""

from tests.support import categories, page, result, txn
from tests.worked_examples.example import Example

EXAMPLES = {}


def _make_page_with_total(total_count, txn_ids, pull_kind, **columns):
    results_json = ", ".join(f'{{"id": "{txn_id}"}}' for txn_id in txn_ids)
    return page(
        f'{{"allTransactions": {{"totalCount": {total_count}, "results": [{results_json}]}}}}',
        pull_kind,
        **columns,
    )


def _make_charges(merchant, *outflows, **fields):
    return [
        txn("t", merchant=merchant, amount=f"-{outflow}", **fields)
        for outflow in outflows
    ]


EXAMPLES["restore_lost_ids"] = Example(
    {
        "ledger_rows": [
            txn(" 2.00000E+17", amount="($1)", account="CHECKING"),
            txn(None, amount="-2"),
            txn(" ", amount="-2"),
            txn("3e+5", amount="-3"),
            txn(None, amount="-4"),
            txn("taken", amount="-4"),
            txn(None, amount="ten"),
            txn("2E17", amount="-1"),
        ],
        "export_pages": [
            page(
                [
                    result("one", amount=-4),
                    result("two", amount=-2),
                    result("taken", amount=-4),
                ],
                "full",
            ),
            page(
                [
                    result(" one", amount=-1),
                    result("x", amount=-3),
                    result("y", amount=-3),
                    result("z", amount=None),
                ]
            ),
        ],
    },
    "row_no old_id match_count status restored_id",
    [
        (1, " 2.00000E+17", 1, "restored", "one"),
        (2, None, 1, "ambiguous", None),
        (3, " ", 1, "ambiguous", None),
        (4, "3e+5", 2, "ambiguous", None),
        (5, None, 0, "unmatched", None),
        (7, None, 0, "unmatched", None),
    ],
)
