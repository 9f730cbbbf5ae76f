"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.plans.reports`."""

from tallyhouse.plans.common_sql import (
    TABLES_SQL,
    clean,
    label,
    latest_per_transaction,
    split_tags,
)

_LEDGER_SHEETS = (
    "group group_category merchant category account account_group account_category merchant_category "
    "merchant_account tag tag_category"
).split()
_BACKLOG_SHEETS = (
    "merchant account category subtype_account_merchant merchant_account account_merchant account_category"
).split()

_LABEL_COLUMNS = ", ".join(
    f"{label(column)} AS {column}" for column in ("account", "merchant", "category")
)
_ACTIVITY_AGGREGATES = "count(nullif(txn_id, '')) AS txn_count, sum(amount) AS net_amount, sum(abs(amount)) AS gross_amount"


def _expand_by_sheet(table: str, sheets: list[str], num_keys: int) -> str:
    """Build SQL that emits each row twice per sheet: once with its grouping keys and once for the sheet total.

    A sheet's name is its grouping keys joined by underscores.
    """
    selects = []
    for sheet in sheets:
        source = (
            f"(SELECT *, unnest({split_tags('tags')}) AS tag FROM {table})"
            if sheet.startswith("tag")
            else table
        )
        for keys in ([f'"{key}"' for key in sheet.split("_")], []):
            padded_keys = ", ".join(
                f"{key} AS key{i}"
                for i, key in enumerate((keys + ["''"] * num_keys)[:num_keys], 1)
            )
            selects.append(
                f"SELECT *, '{sheet}' AS sheet, {padded_keys}, {not keys} AS is_total FROM {source}"
            )
    return f"({' UNION ALL BY NAME '.join(selects)})"


GROUP_NET_BY_YEAR_SQL = f"""{TABLES_SQL}
SELECT *, row_number() OVER (
    PARTITION BY household_id ORDER BY txn_year <> 2026, txn_year DESC, lower(group_name), group_name) AS pos
FROM (SELECT household_id, year(day)::INT AS txn_year, group_name, sum(money) AS net_amount
      FROM ledger WHERE listed_group IS NOT NULL AND day IS NOT NULL AND money IS NOT NULL GROUP BY ALL)
"""

YEARLY_PIVOT_REPORT_SQL = f"""{TABLES_SQL},
included AS (
    FROM (SELECT household_id, year(day) AS year, coalesce(money, 0) AS amount, group_name AS "group", {_LABEL_COLUMNS}, tags
          FROM ledger)
    WHERE year IS NOT NULL AND NOT contains(lower("group"), 'transfers') AND NOT contains(lower(category), 'internal'))
SELECT household_id, sheet, key1, key2, is_total, sum(if(year = 2026, amount, 0)) AS y2026,
       sum(if(year = 2025, amount, 0)) AS y2025, sum(if(year = 2024, amount, 0)) AS y2024,
       sum(if(year BETWEEN 2024 AND 2026, amount, 0)) AS total
FROM {_expand_by_sheet("included", _LEDGER_SHEETS, 2)} GROUP BY ALL
"""

_BUSINESS_SQL = f"""{TABLES_SQL},
selected AS (
    SELECT DISTINCT {clean("category_group.name")} AS "group" FROM category_records
    WHERE regexp_matches(lower("group"), 'business|travel') AND NOT contains(lower("group"), 'personal')),
business AS (
    SELECT l.* REPLACE ({_LABEL_COLUMNS}, money AS amount), s."group", 1 AS counted
    FROM ledger l JOIN selected s
        ON EXISTS (FROM listings g WHERE g.group_name = s."group" AND g.category = {clean("l.category")})
    WHERE year(day) = 2026 AND money IS NOT NULL)
"""

BUSINESS_YEAR_REPORT_SQL = f"""{_BUSINESS_SQL},
zeros AS (SELECT DISTINCT household_id, unnest((SELECT list("group") FROM selected)) AS "group" FROM ledger_rows)
SELECT household_id, sheet, key1, key2, is_total, count(counted) AS txn_count, coalesce(sum(amount), 0) AS net_amount,
       coalesce(sum(abs(amount)), 0) AS gross_amount
FROM ({_expand_by_sheet("business", _LEDGER_SHEETS, 2)} UNION ALL BY NAME {_expand_by_sheet("zeros", ["group"], 2)})
GROUP BY ALL
"""

BUSINESS_DETAIL_SQL = f"""{_BUSINESS_SQL}
SELECT household_id,
       row_number() OVER (PARTITION BY household_id ORDER BY lower("group"), "group", category, day, merchant, row_no)
           AS pos,
       row_no, "group" AS group_name, nullif(txn_id, '') AS txn_id, category, account, day AS txn_date, merchant,
       amount,
       nullif(tags, '') AS tags, nullif(notes, '') AS notes, nullif(raw_name, '') AS raw_name
FROM business
"""

_TAGGED_SQL = f"""{TABLES_SQL},
in_period AS (
    SELECT *, {split_tags("tags")} AS names, year(max(day) OVER (PARTITION BY household_id))::INT AS end_year
    FROM ledger QUALIFY year(day) >= end_year - 2),
tagged AS (
    SELECT household_id, row_no, tag, txn_id, day AS txn_date, {_LABEL_COLUMNS}, {label("raw_name")} AS raw_name,
           {label("notes")} AS notes, coalesce(money, 0) AS amount, end_year
    FROM (SELECT *, unnest(names) AS tag, generate_subscripts(names, 1) AS place FROM in_period)
    QUALIFY row_number() OVER (PARTITION BY row_no, lower(tag) ORDER BY place) = 1),
totalled AS (SELECT *, false AS is_total FROM tagged UNION ALL SELECT * REPLACE ('' AS tag), true FROM tagged)
"""

TAG_ACTIVITY_REPORT_SQL = f"""{_TAGGED_SQL}
SELECT household_id, tag, is_total,
       row_number() OVER (PARTITION BY household_id ORDER BY is_total, gross_amount DESC, txn_count DESC, tag) AS pos,
       * EXCLUDE (household_id, tag, is_total)
FROM (SELECT household_id, tag, is_total, {_ACTIVITY_AGGREGATES}, avg(amount) FILTER (NOT is_total) AS mean_amount,
             min(amount) FILTER (NOT is_total) AS min_amount, max(amount) FILTER (NOT is_total) AS max_amount,
             min(txn_date) FILTER (NOT is_total) AS first_date, max(txn_date) FILTER (NOT is_total) AS last_date
      FROM totalled GROUP BY ALL)
"""

TAG_YEAR_PIVOT_SQL = f"""{_TAGGED_SQL}
SELECT household_id, tag, is_total, row_number() OVER (PARTITION BY household_id ORDER BY is_total, total DESC, tag)
       AS pos,
       * EXCLUDE (household_id, tag, is_total)
FROM (SELECT household_id, tag, is_total, end_year, sum(if(year(txn_date) = end_year, amount, 0)) AS net_0,
             sum(if(year(txn_date) = end_year - 1, amount, 0)) AS net_1,
             sum(if(year(txn_date) = end_year - 2, amount, 0)) AS net_2, sum(amount) AS total
      FROM totalled GROUP BY ALL)
"""

TAG_BREAKDOWNS_SQL = f"""{_TAGGED_SQL}
SELECT household_id, sheet, tag, if(is_total, '', value) AS key2, is_total, {_ACTIVITY_AGGREGATES}
FROM (SELECT *, unnest(['year', 'merchant', 'category']) AS sheet,
             unnest([year(txn_date)::VARCHAR, merchant, category]) AS value FROM totalled)
GROUP BY ALL
"""

TAG_DETAIL_SQL = f"""{_TAGGED_SQL}
SELECT household_id, row_no, tag, txn_id, txn_date, account, merchant, raw_name, amount, category, notes,
       row_number() OVER (household ORDER BY tag, abs(amount) DESC, txn_date DESC, merchant, row_no) AS pos_by_amount,
       row_number() OVER (household ORDER BY tag, merchant, txn_date DESC, abs(amount) DESC, row_no) AS pos_by_merchant,
       row_number() OVER (household ORDER BY tag, txn_date DESC, abs(amount) DESC, merchant, row_no) AS pos_by_date
FROM tagged WINDOW household AS (PARTITION BY household_id)
"""

_BACKLOG_SQL = f"""{TABLES_SQL},
subtypes AS (
    SELECT household_id, {label("display_name")} AS account, arg_min({label("a.subtype.display")}, record_no) AS subtype
    FROM account_records a GROUP BY ALL),
backlog AS (
    SELECT q.*, coalesce(s.subtype, '(unmapped)') AS subtype
    FROM (SELECT * REPLACE ({_LABEL_COLUMNS}, coalesce(money, 0) AS amount) FROM queue) q
    LEFT JOIN subtypes s USING (household_id, account))
"""

BACKLOG_REPORT_SQL = f"""{_BACKLOG_SQL}
SELECT household_id, sheet, key1, key2, key3, is_total,
       row_number() OVER (PARTITION BY household_id, sheet
                          ORDER BY is_total, txn_count DESC, gross_amount DESC, key1, key2, key3) AS pos,
       txn_count, net_amount, gross_amount
FROM (SELECT household_id, sheet, key1, key2, key3, is_total, {_ACTIVITY_AGGREGATES}
      FROM {_expand_by_sheet("backlog", _BACKLOG_SHEETS, 3)} GROUP BY ALL)
"""

BACKLOG_COUNT_MATRIX_SQL = f"""{_BACKLOG_SQL},
counts AS (
    SELECT household_id, matrix, coalesce(down, '') AS row_key, coalesce(across, '') AS col_key,
           count(nullif(txn_id, '')) AS txn_count
    FROM (SELECT household_id, txn_id, unnest(['merchant_account', 'account_merchant', 'account_category']) AS matrix,
                 unnest([merchant, account, account]) AS down, unnest([account, merchant, category]) AS across
          FROM backlog)
    GROUP BY household_id, matrix, CUBE (down, across))
SELECT * EXCLUDE (margin),
       dense_rank() OVER (PARTITION BY household_id, matrix ORDER BY row_key = '', margin DESC, row_key) AS row_pos
FROM (SELECT *, max(txn_count) OVER (PARTITION BY household_id, matrix, row_key) AS margin FROM counts)
"""

BACKLOG_DETAIL_SQL = f"""{_BACKLOG_SQL}
SELECT household_id, queue_no,
       row_number() OVER (PARTITION BY household_id ORDER BY account, merchant, day NULLS LAST, queue_no) AS pos,
       subtype AS account_subtype, nullif(txn_id, '') AS txn_id, account, day AS txn_date, merchant,
       nullif(raw_name, '') AS raw_name, amount, category, nullif(tags, '') AS tags, nullif(notes, '') AS notes,
       is_hidden AS hidden, is_open AS needs_review
FROM backlog
"""

BACKLOG_AGING_SQL = f"""{_BACKLOG_SQL}
SELECT *, row_count / sum(row_count) OVER (PARTITION BY household_id, account) AS account_share
FROM (SELECT household_id, account,
             CASE WHEN age < 0 THEN 'future' WHEN age BETWEEN 0 AND 30 THEN '0-30'
                  WHEN age BETWEEN 31 AND 90 THEN '31-90'
                  WHEN age BETWEEN 91 AND 365 THEN '91-365' WHEN age > 365 THEN 'older' ELSE 'undated' END AS age_band,
             count(*) AS row_count, sum(abs(amount)) AS gross_amount, min(day) AS oldest_date
      FROM (SELECT *, DATE '2026-09-30' - day AS age FROM backlog WHERE is_open IS NOT false) GROUP BY ALL)
"""

MONTHLY_CASH_FLOW_SQL = f"""{TABLES_SQL},
months AS (
    SELECT household_id, date_trunc('month', day) AS month, sum(greatest(money, 0)) AS income,
           sum(greatest(-money, 0)) AS spending
    FROM ledger WHERE day IS NOT NULL AND money IS NOT NULL AND is_hidden IS NOT true AND group_name <> 'Transfers'
    GROUP BY ALL)
SELECT m.household_id, strftime(m.month, '%Y-%m') AS txn_month, m.income, m.spending,
       m.income - m.spending AS net_amount,
       sum(e.income - e.spending) AS running_net,
       sum(e.spending) FILTER (date_diff('month', e.month, m.month) < 12) AS spending_12m
FROM months m JOIN months e ON e.household_id = m.household_id AND e.month <= m.month GROUP BY ALL
"""

NET_WORTH_BY_TYPE_SQL = f"""
WITH considered AS (
    FROM account_records
    QUALIFY {clean("account_id")} IS NULL
         OR row_number() OVER (PARTITION BY household_id, {clean("account_id")} ORDER BY record_no) = 1)
SELECT household_id, type_key, type_key = '' AS is_total, count(*) AS account_count,
       sum(if(balance > 0, balance, 0)) AS assets, sum(if(balance < 0, -balance, 0)) AS debts, sum(balance) AS net_worth
FROM (SELECT household_id, unnest([{label("account_type.name")}, '']) AS type_key,
             coalesce(current_balance, 0) AS balance
      FROM considered WHERE coalesce(include_in_net_worth, true) AND coalesce(include_balance_in_net_worth, true))
GROUP BY ALL
"""

ACCOUNT_BALANCE_HISTORY_SQL = f"""{TABLES_SQL},
counted AS (
    SELECT household_id, {clean("account_id")} AS account_key, date_trunc('month', day) AS month, money
    FROM {latest_per_transaction("(FROM results WHERE pull_kind = 'full')", "page_id", "result_no")}
    WHERE day IS NOT NULL AND money IS NOT NULL AND account_key IS NOT NULL),
spans AS (
    SELECT household_id, account_key, min(month) AS opened, max(max(month)) OVER (PARTITION BY household_id) AS latest
    FROM counted GROUP BY household_id, account_key),
months AS (SELECT *, unnest(generate_series(opened, latest, INTERVAL 1 MONTH)) AS shown FROM spans),
records AS (
    SELECT household_id, {clean("account_id")} AS account_key, current_balance, {label("subtype.display")} AS kind
    FROM account_records QUALIFY row_number() OVER (PARTITION BY household_id, account_key ORDER BY record_no) = 1)
SELECT household_id, account_key AS account_id, strftime(shown, '%Y-%m') AS txn_month,
       coalesce(kind, '(unmapped)') AS account_subtype, count(*) FILTER (month = shown) AS txn_count,
       sum(if(month = shown AND money > 0, money, 0)) AS inflow,
       sum(if(month = shown AND money < 0, -money, 0)) AS outflow,
       max(current_balance) - sum(if(month > shown, money, 0)) AS closing_balance
FROM months JOIN counted USING (household_id, account_key) LEFT JOIN records USING (household_id, account_key)
GROUP BY ALL
"""
