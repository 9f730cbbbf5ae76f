"""DuckDB reference SQL for :mod:`tallyhouse.plans.ingest`. Queries on uploaded files are checked in plain Python."""

from tallyhouse.plans.common_sql import (
    CELLS,
    PARSERS,
    TABLES_SQL,
    cells,
    clean,
    invalid,
    label,
    latest_per_transaction,
    split_tags,
    trim,
    cast_fields,
)

EXPORT_TRANSACTIONS_SQL = f"""{TABLES_SQL}
SELECT household_id, page_id, result_no, {cast_fields("r")} FROM results r WHERE pull_kind = 'full'
"""

REFRESH_UNREVIEWED_SQL = f"""{TABLES_SQL}
SELECT household_id, row_no,
       CASE WHEN page_id IS NULL THEN 'kept' WHEN row_no IS NULL THEN 'appended' ELSE 'updated' END AS action,
       {cast_fields("r")}
FROM refreshed r
"""

REFRESHED_REVIEW_QUEUE_SQL = f"""{TABLES_SQL},
latest AS (
    SELECT household_id, pull_kind, max(run_id) AS run_id
    FROM readable_pages WHERE pull_kind = 'unreviewed' GROUP BY ALL)
SELECT household_id, {cast_fields("q")} FROM review_queue q ANTI JOIN latest USING (household_id)
UNION ALL SELECT household_id, {cast_fields("r")} FROM results r JOIN latest USING (household_id, pull_kind, run_id)
"""

EXPORT_NAME_ID_MAPS_SQL = """
SELECT kind, entry_name, last(id ORDER BY number) AS entry_id,
       row_number() OVER (PARTITION BY kind ORDER BY entry_name) AS pos
FROM (SELECT 'category', category_no, category_name, category_id FROM category_records
      UNION ALL SELECT 'tag', tag_no, tag_name, tag_id FROM tag_records) records(kind, number, entry_name, id)
WHERE entry_name IS NOT NULL GROUP BY kind, entry_name
"""

EXPORT_CATEGORY_GROUPS_SQL = """
SELECT *, row_number() OVER (ORDER BY lower(group_name), lower(category_name), category_no) AS pos
FROM (SELECT category_no, coalesce(category_name, '') AS category_name, coalesce(category_id, '') AS category_id,
             coalesce(category_group.name, '') AS group_name, coalesce(category_group.id, '') AS group_id
      FROM category_records)
"""

EXPORT_ACCOUNT_GROUPS_SQL = rf"""
WITH options AS (
    SELECT {clean("account_type.name")} AS type_key, arg_max(account_type, option_no) AS chosen
    FROM account_type_options GROUP BY type_key),
flat AS (
    SELECT record_no, household_id, coalesce(display_name, '') AS account, account_id,
           {trim("coalesce(nullif(a.account_type.group_key, ''), chosen.group_key, '')")} AS group_key,
           coalesce({clean("a.account_type.display")}, {trim("chosen.display")}, '') AS account_type,
           coalesce({trim("a.account_type.name")}, '') AS type_key, coalesce(subtype.display, '') AS account_subtype,
           coalesce(subtype.name, '') AS subtype_key, coalesce(a.institution.name, '') AS institution,
           a.* EXCLUDE (record_no, household_id, account_id, display_name, account_type, subtype, institution)
    FROM account_records a LEFT JOIN options o ON o.type_key = {trim("a.account_type.name")}),
titled AS (
    SELECT *, coalesce(array_to_string(list_transform(regexp_extract_all(replace(group_key, '_', ' '), '\pL+|\PL+'),
                                       lambda run: upper(run[1]) || lower(run[2:])), ''), '') AS account_group
    FROM flat)
SELECT record_no, household_id,
       row_number() OVER (PARTITION BY household_id ORDER BY lower(account_group), lower(account_type),
                                                             lower(institution), lower(account), record_no) AS pos,
       account, account_id, account_group, * EXCLUDE (record_no, household_id, account, account_id, account_group)
FROM titled
"""

TYPED_LEDGER_SQL = f"""{TABLES_SQL}
SELECT row_no, household_id, id AS txn_id, {label("account")} AS account, day AS txn_date,
       {label("merchant")} AS merchant, {clean("raw_name")} AS raw_name, money AS amount,
       {label("category")} AS category,
       coalesce(array_to_string({split_tags("tags")}, ','), '') AS tags, {clean("notes")} AS notes, is_hidden AS hidden,
       is_open AS needs_review, group_name, year(day)::INT AS txn_year,
       concat_ws(',', {", ".join(f"CASE WHEN {invalid(field, f'l.{field}')} THEN '{field}' END" for field in PARSERS)})
           AS invalid_fields
FROM ledger l
"""

LEDGER_CSV_ROUND_TRIP_SQL = f"""
SELECT row_no, household_id, {", ".join(f"nullif({field}, '') AS {field}" for field in CELLS)} FROM ledger_rows
"""

COMPACT_LEDGER_SQL = f"""{TABLES_SQL}
SELECT row_no, household_id, copies, conflicting, {cells("l")}
FROM (SELECT max(row_no) AS row_no, count(*) AS copies, count(DISTINCT [{", ".join(CELLS[1:])}]) > 1 AS conflicting
      FROM ledger GROUP BY household_id, id, CASE WHEN id IS NULL THEN ledger.row_no END)
JOIN ledger l USING (row_no)
"""

_MATCH_KEY_COLUMNS = f"household_id, day, money, lower({label('account')}) AS account, lower({label('raw_name')}) AS raw_name"

RESTORE_LOST_IDS_SQL = rf"""{TABLES_SQL},
damaged AS (
    SELECT row_no, txn_id, {_MATCH_KEY_COLUMNS} FROM ledger WHERE id IS NULL OR regexp_full_match(id, '\d+(\.\d+)?[Ee]\+\d+')),
candidates AS (
    SELECT id, {_MATCH_KEY_COLUMNS}
    FROM {latest_per_transaction("results", "page_id", "result_no")} ANTI JOIN ledger USING (household_id, id)),
matches AS (
    SELECT row_no, household_id, txn_id, id, count(*) OVER (PARTITION BY household_id, id) AS rivals
    FROM damaged LEFT JOIN candidates USING (household_id, day, money, account, raw_name))
SELECT row_no, household_id, txn_id AS old_id, count(id) AS match_count,
       CASE WHEN match_count = 0 THEN 'unmatched' WHEN match_count = 1 AND max(rivals) = 1 THEN 'restored'
            ELSE 'ambiguous' END AS status,
       if(status = 'restored', max(id), NULL) AS restored_id
FROM matches GROUP BY row_no, household_id, txn_id
"""
