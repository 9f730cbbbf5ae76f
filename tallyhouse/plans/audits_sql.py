"""DuckDB reference SQL for the queries in :mod:`tallyhouse.plans.audits`."""

from tallyhouse.plans.common_sql import (
    CELLS,
    PARSERS,
    TABLES_SQL,
    clean,
    invalid,
    label,
    latest_per_transaction,
    normalize_field,
    normalize_text,
    split_tags,
    cast_fields,
)

_DETAIL_COLUMNS_SQL = ", ".join(CELLS[1:])

LEDGER_QUALITY_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{field}' AS column_name, count(*) AS row_count, count(*) - count({clean(field)}) AS blank_count,
           count(*) FILTER ({clean(field)} <> {field}) AS padded_count,
           count(*) FILTER ({invalid(field) if field in PARSERS else "false"}) AS invalid_count,
           count(DISTINCT {clean(field)}) AS distinct_count, coalesce(max(length({field})), 0)::INT AS max_length
    FROM ledger_rows
    """ for field in CELLS)

PULL_COMPLETENESS_SQL = f"""{TABLES_SQL},
pulls AS (
    SELECT p.household_id, p.run_id, p.pull_kind, count(*) AS page_count,
           count(*) - count(r.page_id) AS unreadable_count,
           max(try_cast(content ->> '$.totalCount' AS BIGINT)) AS expected_count, list(r.page_offset) AS offsets
    FROM export_pages p LEFT JOIN readable_pages r USING (page_id) GROUP BY ALL),
gaps AS (
    SELECT *, list_filter(range(0, greatest(expected_count, 1), if(pull_kind = 'full', 100, 400)),
                          lambda needed: NOT list_contains(offsets, needed)) AS missing
    FROM pulls)
SELECT household_id, run_id, pull_kind, page_count, unreadable_count, count(result_no) AS result_count,
       count(DISTINCT id) AS distinct_ids, expected_count, len(missing) AS missing_pages, missing[1] AS resume_offset
FROM gaps LEFT JOIN results USING (household_id, run_id, pull_kind) GROUP BY ALL
"""

_CHANGED_FIELDS_SQL = ", ".join(
    f"CASE WHEN {normalize_field(field, f'l.{field}')} IS DISTINCT FROM {normalize_field(field, f'r.{field}')} THEN '{field}' END"
    for field in CELLS[1:]
)

LEDGER_EXPORT_DIFF_SQL = f"""{TABLES_SQL},
remote AS {latest_per_transaction("(FROM results WHERE pull_kind = 'full')", "page_id", "result_no")}
SELECT household_id, id AS txn_id, if(page_id IS NULL, 'only_local', if(row_no IS NULL, 'only_remote', 'changed'))
       AS status,
       row_no, page_id, if(status = 'changed', concat_ws(',', {_CHANGED_FIELDS_SQL}), '') AS changed_fields
FROM current_rows l FULL JOIN remote r USING (household_id, id)
WHERE household_id IN (SELECT household_id FROM readable_pages WHERE pull_kind = 'full')
  AND (status <> 'changed' OR changed_fields <> '')
"""

QUEUE_DRIFT_SQL = f"""{TABLES_SQL}
SELECT household_id, id AS txn_id,
       CASE WHEN n IS NULL AND is_open THEN 'not_queued' WHEN n > 0 AND NOT is_open THEN 'already_reviewed'
            WHEN row_no IS NULL THEN 'not_in_ledger' END AS problem,
       row_no, coalesce(n, 0) AS queue_rows
FROM current_rows
FULL JOIN (SELECT household_id, id, count(*) AS n FROM queue WHERE id IS NOT NULL GROUP BY ALL) USING (household_id, id)
WHERE problem IS NOT NULL
"""

TRANSACTION_HISTORY_SQL = f"""{TABLES_SQL},
sightings AS (
    SELECT household_id, id, fetched_at, {cast_fields("r", CELLS[1:])},
           row_number() OVER (PARTITION BY household_id, id ORDER BY fetched_at, page_id, result_no) AS place
    FROM results r WHERE id IS NOT NULL),
versions AS (
    SELECT household_id, id, {_DETAIL_COLUMNS_SQL}, stretch, min(place) AS place, min(fetched_at) AS valid_from,
           count(*) AS sightings
    FROM (SELECT *, place - row_number() OVER (PARTITION BY household_id, id, {_DETAIL_COLUMNS_SQL} ORDER BY place) AS stretch
          FROM sightings)
    GROUP BY ALL)
SELECT household_id, (row_number() OVER in_order)::INT AS version_no, valid_from,
       lead(valid_from) OVER in_order AS valid_to,
       sightings, id AS txn_id, {_DETAIL_COLUMNS_SQL}
FROM versions WINDOW in_order AS (PARTITION BY household_id, id ORDER BY place)
"""

UNKNOWN_NAMES_SQL = f"""{TABLES_SQL},
used AS (
    SELECT household_id, kind, used_name, count(*) AS row_count, min(row_no) AS first_row_no
    FROM (SELECT household_id, row_no, 'category' AS kind, {clean("category")} AS used_name FROM ledger_rows
          UNION SELECT household_id, row_no, 'account', {clean("account")} FROM ledger_rows
          UNION SELECT household_id, row_no, 'tag', unnest({split_tags("tags")}) FROM ledger_rows)
    WHERE used_name IS NOT NULL GROUP BY ALL),
accepted AS (
    SELECT 'account' AS kind, household_id AS owner, {clean("display_name")} AS name FROM account_records
    UNION SELECT 'category', NULL, name FROM known_categories UNION SELECT 'tag', NULL, name FROM known_tags)
SELECT u.*, min(name) AS suggestion
FROM used u LEFT JOIN accepted a
    ON a.kind = u.kind AND coalesce(owner, household_id) = household_id AND {normalize_text("name")} = {normalize_text("used_name")}
GROUP BY ALL HAVING count(*) FILTER (name = used_name) = 0
"""

_CHARGES_SQL = f"""{TABLES_SQL},
charges AS (
    SELECT household_id, row_no, day, money, lower({label("account")}) AS account,
           lower({clean("merchant")}) AS merchant
    FROM current_rows WHERE day IS NOT NULL AND money < 0)"""

DUPLICATE_CHARGE_RUNS_SQL = f"""{_CHARGES_SQL},
breaks AS (
    SELECT *, coalesce(day - lag(day) OVER alike > 3, true) AS starts_run FROM charges WHERE merchant IS NOT NULL
    WINDOW alike AS (PARTITION BY household_id, money, account, merchant ORDER BY day, row_no)),
runs AS (
    SELECT *, count_if(starts_run) OVER (ORDER BY household_id, money, account, merchant, day, row_no) AS run_no
    FROM breaks)
SELECT row_no, household_id, merchant, day AS txn_date, money AS amount, first(row_no) OVER run AS first_row_no,
       first(day) OVER run AS first_date, row_number() OVER run AS run_pos,
       count(*) OVER (PARTITION BY run_no) AS run_size
FROM runs WINDOW run AS (PARTITION BY run_no ORDER BY day, row_no)
"""

DUPLICATE_CHARGES_SQL = f"""{_CHARGES_SQL}
SELECT household_id, a.row_no AS first_row_no, b.row_no AS second_row_no, merchant, money AS amount,
       a.day AS first_date,
       (b.day - a.day)::INT AS days_apart
FROM charges a JOIN charges b USING (household_id, money, account, merchant)
WHERE (a.day, a.row_no) < (b.day, b.row_no) AND b.day - a.day <= 3
"""

TRANSFER_PAIRS_SQL = f"""{TABLES_SQL},
legs AS (
    SELECT row_no, household_id, {label("account")} AS account, day AS txn_date, money AS amount
    FROM current_rows WHERE group_name = 'Transfers' AND day IS NOT NULL AND money <> 0),
choices AS (
    SELECT a.row_no, b.row_no AS pair_row_no, abs(a.txn_date - b.txn_date)::INT AS days_apart
    FROM legs a JOIN legs b ON a.household_id = b.household_id AND a.amount = -b.amount AND a.account <> b.account
    WHERE days_apart <= 3 QUALIFY row_number() OVER (PARTITION BY a.row_no ORDER BY days_apart, b.row_no) = 1)
SELECT * FROM legs
LEFT JOIN (FROM choices c SEMI JOIN choices d ON d.row_no = c.pair_row_no AND d.pair_row_no = c.row_no) USING (row_no)
"""

UNUSUAL_CHARGES_SQL = f"""{TABLES_SQL},
charges AS (
    SELECT row_no, household_id, lower({clean("merchant")}) AS merchant, -money AS flow, (-money * 100)::BIGINT AS cents
    FROM ledger WHERE money < 0 AND {clean("merchant")} IS NOT NULL)
SELECT row_no, household_id, merchant, flow, count(*) OVER peers AS peer_count, typical / 100 AS typical_flow,
       median(abs(cents - typical)) OVER peers / 100 AS spread
FROM (SELECT *, median(cents) OVER (PARTITION BY household_id, merchant) AS typical FROM charges)
WINDOW peers AS (PARTITION BY household_id, merchant)
QUALIFY peer_count >= 8 AND cents > 2 * typical AND cents > typical + 6 * median(abs(cents - typical)) OVER peers
"""

MERCHANT_PRICE_RISES_SQL = f"""{TABLES_SQL},
charges AS (
    SELECT row_no, household_id, {clean("merchant")} AS merchant, day, -money AS flow
    FROM ledger WHERE day IS NOT NULL AND money < 0 AND {clean("merchant")} IS NOT NULL AND is_hidden IS NOT true),
rises AS (
    SELECT *, lag(flow) OVER series AS previous
    FROM charges WINDOW series AS (PARTITION BY household_id, merchant ORDER BY day, row_no)
    QUALIFY previous = lag(flow, 2) OVER series AND flow > previous)
SELECT merchant, strftime(day, '%Y-%m') AS txn_month, count(*) AS rises, count(DISTINCT household_id) AS households,
       sum(flow - previous) AS total_increase,
       median(((flow - previous) * 100)::BIGINT / (previous * 100)::BIGINT) AS median_rate
FROM rises GROUP BY ALL
"""
