"""DuckDB SQL builders for field parsing and common CTEs, shared by the other ``*_sql`` modules.

The reference SQL favors simplicity over speed, using household-wide windows and all-pairs joins. It imports
nothing from the Spark code, so it serves as an independent check on the Spark results.
"""

CELLS = "txn_id account txn_date merchant raw_name amount category tags notes hidden needs_review".split()
EDITABLE_CELLS = (
    "txn_date merchant amount category tags notes hidden needs_review".split()
)

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def clean(text: str) -> str:
    """Return SQL that trims text and converts blanks to null."""
    return f"nullif({trim(text)}, '')"


def label(text: str) -> str:
    """Return SQL that trims text and replaces blanks and nulls with a placeholder."""
    return f"coalesce({clean(text)}, '(blank)')"


def fold(text: str) -> str:
    """Return SQL that trims and lowercases text, converting null to an empty string."""
    return f"lower(coalesce({trim(text)}, ''))"


def normalize_text(text: str) -> str:
    """Return SQL that trims and lowercases text and collapses whitespace to single spaces."""
    return f"regexp_replace({fold(text)}, '{WHITESPACE_PATTERN}+', ' ', 'g')"


def split_tags(text: str) -> str:
    """Return SQL that splits comma-separated text into a list of trimmed, non-empty tags."""
    trimmed_tags = f"list_transform(string_split(coalesce({text}, ''), ','), lambda piece: {trim('piece')})"
    return f"list_filter({trimmed_tags}, lambda piece: piece <> '')"


def amount(text: str) -> str:
    """Return SQL that parses text as a decimal amount, or null if invalid. Parentheses denote a negative amount."""
    is_parenthesized = f"({trim(text)} LIKE '(%)')"
    number = trim(
        f"regexp_replace(CASE WHEN {is_parenthesized} THEN {trim(text)}[2:-2] ELSE {text} END, '[$,]', '', 'g')"
    )
    is_number = rf"regexp_full_match({number}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    value = f"try_cast({number} AS DECIMAL(18, 2))"
    return f"CASE WHEN NOT {is_number} THEN NULL WHEN {is_parenthesized} THEN -abs({value}) ELSE {value} END"


def day(text: str) -> str:
    """Return SQL that parses text as a date, or null if invalid."""
    date_formats = {
        r"\d{4}-\d\d?-\d\d?": "%Y-%m-%d",
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
        r"\d\d?/\d\d?/\d\d": "%m/%d/%y",
    }
    branches = " ".join(
        f"WHEN regexp_full_match({trim(text)}, '{pattern}') THEN try_strptime({trim(text)}, '{date_format}')::DATE"
        for pattern, date_format in date_formats.items()
    )
    return f"CASE WHEN contains({text}, '0000') THEN NULL {branches} END"


def flag(text: str) -> str:
    """Return SQL that parses text as a boolean, or null if invalid."""
    normalized = fold(text)
    return f"""CASE WHEN {normalized} IN ('true', '1', 'yes', 'y') THEN true
                    WHEN {normalized} IN ('false', '0', 'no', 'n') THEN false END"""


PARSERS = {"txn_date": day, "amount": amount, "hidden": flag, "needs_review": flag}


def cast_field(field: str, text: str | None = None) -> str:
    """Return SQL that casts a field to its data type, converting empty strings to null."""
    return (
        PARSERS[field](text or field)
        if field in PARSERS
        else f"nullif({text or field}, '')"
    )


def invalid(field: str, text: str | None = None) -> str:
    """Return a SQL predicate that is true when a field is non-blank but cannot be parsed."""
    return f"({clean(text or field)} IS NOT NULL AND {cast_field(field, text)} IS NULL)"


def normalize_field(field: str, text: str) -> str:
    """Return SQL that converts a field's raw text to a canonical string for comparison."""
    value = (
        cast_field(field, text)
        if field in PARSERS
        else f"to_json({split_tags(text)})" if field == "tags" else clean(text)
    )
    return f"({value})::VARCHAR"


def cells(table: str) -> str:
    """Return a select list of the eleven ledger fields, qualified by table."""
    return ", ".join(f"{table}.{field}" for field in CELLS)


def cast_fields(table: str, fields: list[str] = CELLS) -> str:
    """Return a select list that casts the given fields of a table to their data types."""
    return ", ".join(
        f"{cast_field(field, f'{table}.{field}')} AS {field}" for field in fields
    )


def patched_fields(row_alias: str, edit_alias: str) -> str:
    """Return a select list of a row's ledger fields with an edit applied."""
    return ", ".join(
        (
            f"CASE WHEN list_contains({edit_alias}.present, '{field}') THEN {edit_alias}.{field} ELSE {row_alias}.{field} END AS {field}"
            if field in EDITABLE_CELLS
            else f"{row_alias}.{field}"
        )
        for field in CELLS
    )


def latest_per_transaction(table: str, *order: str) -> str:
    """Return a subquery that keeps the latest row for each household and non-null transaction id."""
    order_by_desc = ", ".join(f"{column} DESC" for column in order)
    return f"""(
        SELECT * FROM {table} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY household_id, id ORDER BY {order_by_desc}) = 1)"""


def with_parsed_columns(table: str) -> str:
    """Return a subquery that adds the parsed id, date, amount, both flags and the category group to a raw table."""
    return f"""(
        SELECT t.*, {clean("t.txn_id")} AS id, {day("t.txn_date")} AS day, {amount("t.amount")} AS money,
               {flag("t.hidden")} AS is_hidden, {flag("t.needs_review")} AS is_open, g.group_name AS listed_group,
               coalesce(g.group_name, 'Unmapped') AS group_name
        FROM {table} t LEFT JOIN last_listings g ON g.category = {trim("t.category")})"""


def _name_id_lookup(kind: str) -> str:
    return f"""(
        SELECT {clean(f"{kind}_name")} AS name, arg_max({clean(f"{kind}_id")}, {kind}_no) AS resolved
        FROM {kind}_records WHERE name IS NOT NULL AND {clean(f"{kind}_id")} IS NOT NULL GROUP BY name)"""


# Shared CTEs prepended to the queries. DuckDB evaluates only the ones that a query references.
TABLES_SQL = f"""
WITH RECURSIVE
listings AS (
    SELECT category_no, {clean("category_name")} AS category, {clean("category_group.name")} AS group_name
    FROM category_records WHERE category IS NOT NULL AND group_name IS NOT NULL),
last_listings AS (SELECT category, arg_max(group_name, category_no) AS group_name FROM listings GROUP BY category),
known_categories AS {_name_id_lookup("category")},
known_tags AS {_name_id_lookup("tag")},
lines AS (SELECT list_name, line_no, {clean("line_text")} AS term FROM term_lines WHERE term IS NOT NULL),
terms AS (SELECT * FROM lines WHERE NOT starts_with(term, '#')),
ledger AS MATERIALIZED {with_parsed_columns("ledger_rows")},
queue AS MATERIALIZED {with_parsed_columns("review_queue")},
parsed_pages AS MATERIALIZED (
    SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END::JSON -> 'allTransactions' AS content
    FROM export_pages),
readable_pages AS (
    SELECT *, json_extract(content, '$.results[*]') AS items
    FROM parsed_pages WHERE json_type(content, '$.results') = 'ARRAY'),
result_cells AS (
    SELECT * EXCLUDE (r), r ->> '$.id' AS txn_id, r ->> '$.account.displayName' AS account, r ->> '$.date' AS txn_date,
           coalesce(nullif(r ->> '$.merchant.name', ''), r ->> '$.merchantName') AS merchant,
           coalesce(nullif(r ->> '$.plaidName', ''), r ->> '$.originalName') AS raw_name,
           r ->> '$.amount' AS amount, r ->> '$.category.name' AS category, r ->> '$.account.id' AS account_id,
           array_to_string(list_filter(json_extract_string(r, '$.tags[*].name'), lambda tag: tag <> ''), ',') AS tags,
           r ->> '$.notes' AS notes, r ->> '$.hideFromReports' AS hidden, r ->> '$.needsReview' AS needs_review
    FROM (SELECT page_id, household_id, run_id, pull_kind, fetched_at,
                 generate_subscripts(items, 1)::INT AS result_no, unnest(items) AS r FROM readable_pages)),
results AS MATERIALIZED {with_parsed_columns("result_cells")},
edit_tags AS (
    SELECT edit_no, bool_or(resolved IS NULL) AS unknown, string_agg(resolved, ',' ORDER BY place) AS ids
    FROM (SELECT edit_no, unnest(names) AS name, generate_subscripts(names, 1) AS place
          FROM (SELECT edit_no, {split_tags("tags")} AS names FROM edit_rows))
    LEFT JOIN known_tags USING (name) GROUP BY edit_no),
edits AS MATERIALIZED (
    SELECT e.*, {clean("txn_id")} AS id, k.resolved AS resolved_category, coalesce(t.ids, '') AS resolved_tags,
           CASE WHEN id IS NULL THEN 'txn_id'
                WHEN list_contains(present, 'category') AND {clean("category")} IS NOT NULL AND k.resolved IS NULL
                    THEN 'category'
                WHEN list_contains(present, 'amount') AND {invalid("amount")} THEN 'amount'
                WHEN list_contains(present, 'txn_date') AND {invalid("txn_date")} THEN 'txn_date'
                WHEN list_contains(present, 'hidden') AND {invalid("hidden")} THEN 'hidden'
                WHEN list_contains(present, 'needs_review') AND {invalid("needs_review")} THEN 'needs_review'
                WHEN list_contains(present, 'tags') AND t.unknown THEN 'tags' END AS reject_field,
           edit_no IN (SELECT edit_no FROM delivery_acks WHERE ok) AS delivered
    FROM edit_rows e LEFT JOIN known_categories k ON k.name = {trim("category")} LEFT JOIN edit_tags t USING (edit_no)),
valid_edits AS (SELECT * FROM edits WHERE reject_field IS NULL),
accepted_edits AS {latest_per_transaction("(SELECT * FROM valid_edits WHERE delivered)", "edit_no")},
current_rows AS {latest_per_transaction("ledger", "row_no")},
incoming AS {latest_per_transaction("(SELECT * FROM results WHERE pull_kind = 'unreviewed')", "page_id", "result_no")},
upserted AS (
    SELECT i.household_id, c.row_no, i.page_id, {cells("i")}
    FROM incoming i LEFT JOIN current_rows c USING (household_id, id)),
refreshed AS (
    SELECT * FROM upserted UNION ALL
    SELECT household_id, row_no, NULL, {cells("l")} FROM ledger_rows l ANTI JOIN upserted USING (row_no))
"""
