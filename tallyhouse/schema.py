"""Column names and schema constants shared by all jobs.

A *ledger* holds one row per transaction: eleven raw string *fields*, exactly as users entered them, plus the
household id and a row number that defines row order. Any extra user-defined columns are packed into a single
array column; see ``functions.user_columns``.
"""

HOUSEHOLD = "household_id"

# The trimmed transaction id. It identifies a transaction only within its household.
TXN_KEY = "txn_key"
TRANSACTION_KEYS = (HOUSEHOLD, TXN_KEY)

# Columns with this prefix hold writer metadata for one stored version and are not part of the table schema.
METADATA_PREFIX = "tallyhouse_"

# The ledger fields in file order, mapped to their CSV headers.
HEADERS = {
    "txn_id": "Transaction ID",
    "account": "Account",
    "txn_date": "Date",
    "merchant": "Merchant",
    "raw_name": "Plaid Name",
    "amount": "Amount",
    "category": "Category",
    "tags": "Tags",
    "notes": "Notes",
    "hidden": "Hide From Reports",
    "needs_review": "Needs Review",
}

# Alternative headers accepted for each field, in priority order.
ALIASES = {
    "txn_id": ("id", "transaction_id"),
    "account": ("account_name",),
    "merchant": ("merchant_name",),
    "category": ("category_name",),
    "hidden": ("hide_from_reports",),
    "needs_review": ("needs_review",),
}

# User-defined columns that affect how a row is interpreted, with their headers in priority order.
OPTIONAL_COLUMNS = {
    "group_name": ("Group", "Group Name", "category_group"),
    "account_id": ("Account ID",),
}

# Lowercase headers of the household column in multi-household files, in priority order.
HOUSEHOLD_HEADERS = (HOUSEHOLD, "household")

# State columns that streaming jobs keep on ledger and queue rows, mapped to the prefix of their data type.
STREAM_STATE_COLUMNS = {
    "page_id": "bigint",
    "result_no": "int",
    "edited_by": "struct",
    "unedited": "struct",
    "edits_applied": "bigint",
}

# Flags edits from legacy-format files, which are sent and applied under separate rules.
LEGACY_FORMAT = "older_style"

LEDGER_FIELDS = tuple(HEADERS)
DETAIL_FIELDS = LEDGER_FIELDS[1:]
PARSED_FIELDS = ("txn_date", "amount", "hidden", "needs_review")
EDITABLE_FIELDS = (
    "txn_date",
    "merchant",
    "amount",
    "category",
    "tags",
    "notes",
    "hidden",
    "needs_review",
)
REQUIRED_FIELDS = ("txn_id", "txn_date", "amount", "category")

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(38,2)"

BLANK = "(blank)"
UNMAPPED_GROUP = "Unmapped"
UNMAPPED_ACCOUNT = "(unmapped)"
TRANSFER_GROUP = "Transfers"
INCOME_GROUP = "Income"


def accepted_headers(field: str) -> list[str]:
    """Return the lowercase file headers accepted for ``field``, in priority order."""
    return [header.lower() for header in (HEADERS[field], *ALIASES.get(field, ()))]
