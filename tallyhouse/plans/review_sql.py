"""DuckDB SQL equivalents of the plans in :mod:`tallyhouse.plans.review`."""

from tallyhouse.plans.common_sql import (
    CELLS,
    WHITESPACE_PATTERN,
    TABLES_SQL,
    cells,
    clean,
    fold,
)

_TERM_LIST_COLUMNS = {
    "merchants": "merchant",
    "accounts": "account",
    "categories": "category",
    "groups": "listed_group",
}


def _hit(list_name: str) -> str:
    return f"EXISTS (FROM terms WHERE list_name = '{list_name}' AND contains({fold(_TERM_LIST_COLUMNS[list_name])}, lower(term)))"


def _first_matches(table: str, order: str, condition: str) -> str:
    return f"""(
        SELECT * FROM {table} WHERE id IS NOT NULL AND ({condition})
        QUALIFY row_number() OVER (PARTITION BY household_id, id ORDER BY {order}) = 1)"""


def _with_position(matches: str, order: str, *keys: str) -> str:
    sort_keys = ", ".join(fold(key) for key in (*keys, "txn_id"))
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY alike DESC, {sort_keys}, {order}) AS pos
        FROM (SELECT *, count(*) OVER (PARTITION BY household_id, {fold(keys[0])}) AS alike FROM {matches}))"""


_QUEUE_MATCHES = _first_matches(
    "queue", "queue_no", " OR ".join(map(_hit, _TERM_LIST_COLUMNS))
)
_EXACT_CATEGORY_MATCH = f"{fold('category')} IN (SELECT lower(term) FROM terms WHERE list_name = 'categories')"

REVIEW_BATCH_FROM_QUEUE_SQL = f"""{TABLES_SQL}
SELECT household_id, queue_no, pos, {cells("b")}
FROM {_with_position(_QUEUE_MATCHES, "queue_no", "merchant", "account", "category")} b
"""

REVIEW_BATCH_FROM_LEDGER_SQL = f"""{TABLES_SQL}
SELECT household_id, row_no, pos, {cells("b")}
FROM {_with_position(_first_matches("ledger", "row_no", _EXACT_CATEGORY_MATCH), "row_no", "category", "merchant", "account")} b
"""

REVIEW_BATCH_APPEND_SQL = f"""{TABLES_SQL},
first_run AS {_first_matches("ledger", "row_no", _hit("accounts"))},
second_run AS (FROM {_first_matches("ledger", "row_no", _hit("groups"))} ANTI JOIN first_run USING (household_id, id))
SELECT household_id, row_no, run_no, row_number() OVER (PARTITION BY household_id ORDER BY run_no, b.pos) AS pos,
       {cells("b")}
FROM (SELECT 1 AS run_no, * FROM {_with_position("first_run", "row_no", "account", "merchant", "category")}
      UNION ALL SELECT 2, * FROM {_with_position("second_run", "row_no", "listed_group", "category", "merchant")}) b
"""

REVIEW_BATCH_FROM_IDS_SQL = f"""{TABLES_SQL},
mentions AS (
    SELECT household_id, request_no, unnest(pieces) AS id, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, regexp_split_to_array(id_list, '[,;]|{WHITESPACE_PATTERN}') AS pieces FROM id_requests)),
requested AS (
    SELECT household_id, id, row_number() OVER (PARTITION BY household_id ORDER BY min([request_no, place])) AS pos
    FROM mentions WHERE id <> '' GROUP BY household_id, id)
SELECT household_id, id AS requested_id, pos, row_no IS NOT NULL AS found, row_no, {cells("c")}
FROM requested LEFT JOIN current_rows c USING (household_id, id)
"""

SEARCH_ALL_FIELDS_SQL = f"""{TABLES_SQL},
searched AS MATERIALIZED (
    SELECT row_no, lower(concat_ws(' | ', {", ".join(map(clean, CELLS))})) AS line FROM ledger_rows)
SELECT household_id, row_no, matched_patterns, {cells("l")}
FROM (SELECT row_no, string_agg(term, ' | ' ORDER BY line_no) AS matched_patterns
      FROM searched JOIN lines ON list_name = 'patterns' AND contains(line, lower(term)) GROUP BY row_no)
JOIN ledger_rows l USING (row_no)
"""

REVIEW_FILTER_DRY_RUN_SQL = f"""{TABLES_SQL},
selected AS (SELECT queue_no, {", ".join(f"{_hit(name)} AS in_{name}" for name in _TERM_LIST_COLUMNS)} FROM {_QUEUE_MATCHES})
SELECT household_id, count(*) AS rows_scanned, count(s.queue_no) AS rows_selected,
       count(*) FILTER (in_merchants) AS merchant_hits, count(*) FILTER (in_accounts) AS account_hits,
       count(*) FILTER (in_categories) AS category_hits, count(*) FILTER (in_groups) AS group_hits
FROM queue LEFT JOIN selected s USING (queue_no) GROUP BY household_id
"""
