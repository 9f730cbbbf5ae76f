"""Worked examples for jobs that process uploaded ledger files."""

from tests.support import categories, terms, txn, make_upload
from tests.worked_examples.example import Example

CORE_HEADER = "Transaction ID,Date,Amount,Category"

EXAMPLES = {}

EXAMPLES["reload_household_ledgers"] = Example(
    {
        "ledger_rows": [
            txn("stale"),
            txn("emptied", household_id=2),
            *[txn("kept", household_id=3)] * 2,
        ],
        "uploaded_files": [
            make_upload(
                f"{CORE_HEADER},category_group, GROUP \na,,,Groceries,Outranked, Own \nb,,,Groceries,Outranked,"
            ),
            make_upload(f"{CORE_HEADER}\n,,,Groceries\nd,,,Unlisted"),
            make_upload(CORE_HEADER, household_id=2),
            make_upload("Transaction ID,Amount\nrejected,1", household_id=3),
        ],
        "category_records": categories(Food=["Groceries"]),
    },
    "origin source_no record_no household_id pos group_name txn_id",
    [
        ("loaded", 1, 1, 1, 1, "Own", "a"),
        ("loaded", 1, 2, 1, 2, "", "b"),
        ("loaded", 2, 1, 1, 3, "Food", None),
        ("loaded", 2, 2, 1, 4, "", "d"),
        ("kept", 3, 0, 3, 1, "Food", "kept"),
        ("kept", 4, 0, 3, 2, "Food", "kept"),
    ],
)

EXAMPLES["screen_files_for_recurring"] = Example(
    {
        "uploaded_files": [
            make_upload(
                "Date,Amount,Category,Plaid Name,Hide From Reports\n2030-01-01,0,Gym\n2021-02-27,-1,Gym,,y\n"
                "2021-02-28,-1,Gym,STATEMENT\n2024-02-29,1,Gym,,y\n2024-01-01,1,Other\n2024-01-01,-1,Other"
            ),
            make_upload("id,Date,Amount\n x ,2020-01-01,-1\n,someday,-1"),
        ],
        "category_records": categories(Fitness=["Gym"]),
        "term_lines": terms(recurring_groups=["FITNESS"]),
    },
    "file_id txn_id merchant group_name anchor_date verdict",
    [
        (1, "0", "(blank)", "Fitness", "2024-02-29", "unusable"),
        (1, "1", "(blank)", "Fitness", "2024-02-29", "too_old"),
        (1, "2", "STATEMENT", "Fitness", "2024-02-29", "analyzed"),
        (1, "3", "(blank)", "Fitness", "2024-02-29", "hidden"),
        (1, "4", "(blank)", "Unmapped", "2024-02-29", "not_expense"),
        (1, "5", "(blank)", "Unmapped", "2024-02-29", "not_selected"),
        (2, " x ", "(blank)", "Unmapped", "2020-01-01", "missing_columns"),
        (2, None, "(blank)", "Unmapped", "2020-01-01", "missing_columns"),
    ],
)
