"""DuckDB SQL for the exact results of :mod:`tallyhouse.plans.insights`.

Estimates and models are validated by their error instead.
"""

from tallyhouse.plans.common_sql import TABLES_SQL, clean

SIMILAR_MERCHANT_NAMES_SQL = f"""
WITH names AS (
    SELECT *, list_distinct(list_transform(range(1, length(name) - 1), lambda start: substring(name, start, 3)))
           AS grams
    FROM (SELECT household_id, lower({clean("merchant")}) AS name, count(*) AS n FROM ledger_rows GROUP BY ALL)
    WHERE length(name) >= 3)
SELECT household_id, a.name AS name_a, b.name AS name_b,
       len(list_intersect(a.grams, b.grams)) / list_unique(a.grams || b.grams) AS similarity, a.n AS rows_a,
       b.n AS rows_b
FROM names a JOIN names b USING (household_id) WHERE a.name < b.name AND similarity >= 0.7
"""

MERCHANT_ALIAS_CLUSTERS_SQL = rf"""
WITH RECURSIVE
uses AS (
    SELECT lower({clean("merchant")}) AS name, nullif(regexp_replace(lower(raw_name), '\PL', '', 'g'), '') AS stem,
           count(*) AS n
    FROM ledger_rows WHERE name IS NOT NULL GROUP BY ALL),
names AS (SELECT name, sum(n)::BIGINT AS n FROM uses GROUP BY name),
links AS (SELECT DISTINCT a.name AS member, b.name AS linked FROM uses a JOIN uses b USING (stem)),
reach AS (SELECT name, name AS member FROM names UNION SELECT name, linked FROM reach JOIN links USING (member))
SELECT own.name AS merchant, first(other.name ORDER BY other.n DESC, other.name) AS canonical_name, own.n AS row_count,
       count(*) AS cluster_names, sum(other.n)::BIGINT AS cluster_rows
FROM reach JOIN names own USING (name) JOIN names other ON other.name = member GROUP BY own.name, own.n
"""

MERCHANT_RENAME_CHAINS_SQL = f"""{TABLES_SQL},
rules AS (
    SELECT household_id, {clean("c.merchant")} AS old_name, arg_max({clean("e.merchant")}, edit_no) AS next_name
    FROM edits e JOIN current_rows c USING (household_id, id)
    WHERE list_contains(present, 'merchant') AND {clean("e.merchant")} <> old_name GROUP BY ALL),
walks AS (
    SELECT household_id, old_name, next_name AS reached, [old_name] AS path FROM rules
    UNION ALL
    SELECT w.household_id, w.old_name, r.next_name, list_append(path, reached)
    FROM walks w JOIN rules r ON r.household_id = w.household_id AND r.old_name = reached
    WHERE NOT list_contains(path, reached)),
ends AS (FROM walks w ANTI JOIN rules r ON r.household_id = w.household_id AND r.old_name = reached)
SELECT household_id, old_name, next_name, reached AS final_name, len(path)::INT AS hops, reached IS NULL AS looped,
       ledger_count
FROM rules LEFT JOIN ends USING (household_id, old_name)
JOIN (SELECT household_id, {clean("merchant")} AS old_name, count(*) AS ledger_count FROM ledger_rows GROUP BY ALL)
USING (household_id, old_name)
"""

RECOGNISE_MERCHANTS_SQL = f"""
WITH spellings AS (SELECT {clean("merchant")} AS spelling, count(*) AS uses FROM ledger_rows GROUP BY ALL),
names AS (
    SELECT lower(spelling) AS name, first(spelling ORDER BY uses DESC, spelling) AS usual
    FROM spellings WHERE length(name) >= 3 GROUP BY name)
SELECT row_no, household_id, count(name) AS match_count, first(name ORDER BY length(name) DESC, name) AS best_name,
       first(usual ORDER BY length(name) DESC, name) AS proposed_merchant,
       CASE WHEN match_count = 0 THEN 'unmatched' WHEN own IS NULL THEN 'fill'
            WHEN bool_or(name = own) THEN 'agrees' ELSE 'differs' END AS verdict
FROM (SELECT *, lower({clean("merchant")}) AS own, lower(raw_name) AS statement
      FROM ledger_rows WHERE {clean("raw_name")} IS NOT NULL)
LEFT JOIN names ON contains(statement, name) GROUP BY row_no, household_id, own
"""
