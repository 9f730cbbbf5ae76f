"""DuckDB reference SQL for the queries in :mod:`tallyhouse.plans.edits`."""

from tallyhouse.plans.common_sql import (
    CELLS,
    EDITABLE_CELLS,
    PARSERS,
    TABLES_SQL,
    cells,
    clean,
    flag,
    with_parsed_columns,
    invalid,
    latest_per_transaction,
    normalize_field,
    patched_fields,
    split_tags,
    cast_field,
)


def _if_present(cell: str, value: str) -> str:
    return f"CASE WHEN list_contains(present, '{cell}') THEN {value} END"


def _apply_edits_sql(table: str, order: str, latest_edits: str) -> str:
    return f"""(
        SELECT {order}, household_id, w.edit_no, {patched_fields("t", "w")}
        FROM {table} t LEFT JOIN {latest_edits} w USING (household_id, id))"""


def _reconciliation_ctes(latest_edits: str) -> str:
    return f"""
patched_ledger AS {_apply_edits_sql("ledger", "row_no", latest_edits)},
survivors AS (FROM {_apply_edits_sql("queue", "queue_no", latest_edits)} WHERE {flag("needs_review")} IS NOT false),
requeued AS (
    SELECT l.* FROM patched_ledger l JOIN {latest_edits} w USING (edit_no)
    WHERE {_if_present("needs_review", flag("w.needs_review"))} AND NOT EXISTS (
        FROM survivors s WHERE s.household_id = w.household_id AND {clean("s.txn_id")} = w.id)
    QUALIFY row_number() OVER (PARTITION BY edit_no ORDER BY row_no) = 1)"""


_SET_FIELDS = ", ".join(
    _if_present(
        field,
        f"if({clean(field)} IS NULL AND '{field}' IN ('hidden', 'notes', 'needs_review'), NULL, '{field}')",
    )
    for field in (
        "category",
        "merchant",
        "amount",
        "txn_date",
        "hidden",
        "notes",
        "needs_review",
        "tags",
    )
)

EDIT_DRY_RUN_SQL = f"""{TABLES_SQL}
SELECT edit_no, household_id, reject_field, changes.* EXCLUDE (edit_no)
FROM edits LEFT JOIN (
    SELECT edit_no, id AS txn_id, concat_ws(',', {_SET_FIELDS}) AS set_fields,
           {_if_present("category", "resolved_category")} AS category_id,
           {_if_present("merchant", clean("merchant"))} AS merchant,
           {_if_present("amount", cast_field("amount"))} AS amount, {_if_present("txn_date", cast_field("txn_date"))} AS txn_date,
           {_if_present("hidden", cast_field("hidden"))} AS hidden, {_if_present("notes", clean("notes"))} AS notes,
           {_if_present("needs_review", cast_field("needs_review"))} AS needs_review,
           {_if_present("tags", "resolved_tags")} AS tag_ids
    FROM valid_edits) changes USING (edit_no)
"""

EDIT_REJECTIONS_SQL = f"""{TABLES_SQL}
SELECT edit_no, household_id, batch_id, txn_id, reject_field,
       CASE reject_field WHEN 'txn_id' THEN txn_id WHEN 'category' THEN category WHEN 'amount' THEN amount
            WHEN 'txn_date' THEN txn_date WHEN 'hidden' THEN hidden WHEN 'needs_review' THEN needs_review
            ELSE list_filter({split_tags("tags")}, lambda tag: NOT list_contains(known, tag))[1] END AS reject_value
FROM (SELECT *, (SELECT coalesce(list(name), []) FROM known_tags) AS known FROM edits WHERE reject_field IS NOT NULL)
"""

EDIT_OUTBOX_SQL = f"""{TABLES_SQL},
pending AS (
    SELECT *, NOT {_if_present("needs_review", flag("needs_review"))} AS reviewed FROM valid_edits WHERE NOT delivered),
calls AS (
    SELECT edit_no, 1 AS step, 'update' AS call_kind, NULL::BOOLEAN AS reviewed, NULL::VARCHAR AS tag_ids FROM pending
    UNION ALL SELECT edit_no, 2, 'review', reviewed, NULL FROM pending WHERE reviewed IS NOT NULL
    UNION ALL SELECT edit_no, 3, 'tags', NULL, resolved_tags FROM pending WHERE list_contains(present, 'tags'))
SELECT edit_no, call_kind, row_number() OVER (PARTITION BY edit_no ORDER BY step)::INT AS call_no, household_id,
       id AS txn_id, c.reviewed, tag_ids,
       (SELECT count(DISTINCT ack_id) FROM delivery_acks a WHERE a.edit_no = c.edit_no) AS failed_attempts
FROM calls c JOIN pending USING (edit_no)
"""

APPLY_EDITS_SQL = f"""{TABLES_SQL}
SELECT * FROM {_apply_edits_sql("ledger", "row_no", "accepted_edits")}
"""

RECONCILE_REVIEW_QUEUE_SQL = f"""{TABLES_SQL}, {_reconciliation_ctes("accepted_edits")}
SELECT 'queue' AS origin, queue_no AS source_no, household_id, {cells("s")} FROM survivors s
UNION ALL SELECT 'ledger', row_no, household_id, {cells("r")} FROM requeued r
"""

RECOVER_LOCAL_EDITS_SQL = f"""{TABLES_SQL}, {_reconciliation_ctes(latest_per_transaction("edits", "edit_no"))}
SELECT 'ledger' AS target, row_no AS source_no, household_id, {cells("l")} FROM patched_ledger l
UNION ALL SELECT 'queue', queue_no, household_id, {cells("s")} FROM survivors s
UNION ALL SELECT 'requeued', row_no, household_id, {cells("r")} FROM requeued r
"""

_REVIEWED_EDITS = f"(FROM edits WHERE id IS NOT NULL AND NOT {_if_present('needs_review', flag('needs_review'))})"

_COALESCED_FIELDS = ", ".join(
    (
        f"""coalesce(last(e.{field} ORDER BY edit_no) FILTER (list_contains(present, '{field}') AND e.{field} <> ''),
                 min(l.{field})) AS {field}"""
        if field in ("merchant", "notes", "hidden", "needs_review")
        else f"min(l.{field}) AS {field}"
    )
    for field in CELLS
)


def _apply_raw_id_edits_sql(table: str, order: str) -> str:
    return f"""(
        SELECT {order}, l.household_id, count(edit_no) AS edit_count, {_COALESCED_FIELDS}
        FROM {table} l LEFT JOIN {_REVIEWED_EDITS} e
            ON e.delivered AND e.household_id = l.household_id AND e.txn_id = l.txn_id
        GROUP BY {order}, l.household_id)"""


APPLY_RAW_ID_EDITS_SQL = (
    f"{TABLES_SQL} SELECT * FROM {_apply_raw_id_edits_sql('ledger_rows', 'row_no')}"
)

RAW_ID_REVIEW_QUEUE_SQL = f"""{TABLES_SQL}
SELECT * EXCLUDE (edit_count) FROM {_apply_raw_id_edits_sql("review_queue", "queue_no")} WHERE {flag("needs_review")} IS NOT false
"""


def _name_or_null(cell: str) -> str:
    return _if_present(cell, f"if(lower({clean(cell)}) = 'nan', NULL, {clean(cell)})")


RAW_ID_EDIT_PLAN_SQL = f"""{TABLES_SQL}
SELECT *, coalesce(merchant, category_id, notes, hidden::VARCHAR) IS NOT NULL AS has_update, true AS reviewed
FROM (SELECT edit_no, household_id, id AS txn_id, {_name_or_null("merchant")} AS merchant,
             {_name_or_null("category_id")} AS category_id, {_if_present("notes", cast_field("notes"))} AS notes,
             {_if_present("hidden", flag("hidden"))} AS hidden
      FROM {_REVIEWED_EDITS})
"""

_OUTCOMES = ("skipped", "unanswered", "failed", "superseded", "unmatched", "applied")

EDIT_OUTCOME_COUNTS_SQL = f"""{TABLES_SQL},
outcomes AS (
    SELECT household_id, batch_id,
           (SELECT count(*) FROM ledger l WHERE l.household_id = e.household_id AND l.id = e.id) AS reach,
           CASE WHEN reject_field IS NOT NULL THEN 'skipped'
                WHEN edit_no NOT IN (SELECT edit_no FROM delivery_acks) THEN 'unanswered'
                WHEN NOT delivered THEN 'failed'
                WHEN edit_no NOT IN (SELECT edit_no FROM accepted_edits) THEN 'superseded'
                WHEN NOT EXISTS (FROM ledger l WHERE l.household_id = e.household_id AND l.id = e.id) THEN 'unmatched'
                ELSE 'applied' END AS outcome
    FROM edits e)
SELECT household_id, batch_id, count(*) AS edit_count,
       {", ".join(f"count(*) FILTER (outcome = '{outcome}') AS {outcome}" for outcome in _OUTCOMES)},
       sum(if(outcome = 'applied', reach, 0))::BIGINT AS rows_patched
FROM outcomes GROUP BY household_id, batch_id
"""

EDIT_CHANGE_LOG_SQL = TABLES_SQL + " UNION ALL ".join(f"""
    SELECT row_no, '{field}' AS field, household_id, id AS txn_id, edit_no, l.{field} AS old_value, e.{field} AS new_value
    FROM ledger l JOIN accepted_edits e USING (household_id, id)
    WHERE list_contains(present, '{field}') AND {normalize_field(field, f"l.{field}")} IS DISTINCT
    FROM {normalize_field(field, f"e.{field}")}
    """ for field in EDITABLE_CELLS)

EDIT_IMPACT_ON_TOTALS_SQL = f"""{TABLES_SQL},
patched AS {with_parsed_columns(_apply_edits_sql("ledger", "row_no", latest_per_transaction("valid_edits", "edit_no")))}
SELECT household_id, year(day)::INT AS txn_year, group_name, sum(if(edited, 0, money)) AS net_before,
       sum(if(edited, money, 0)) AS net_after, net_after - net_before AS net_change
FROM (SELECT household_id, day, group_name, money, false AS edited FROM ledger
      UNION ALL SELECT household_id, day, group_name, money, true FROM patched)
WHERE day IS NOT NULL AND money IS NOT NULL GROUP BY household_id, txn_year, group_name HAVING net_change <> 0
"""

_EDIT_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT household_id, id, edit_no, '{field}' AS field, [{normalize_field(field, field)}] AS value
        FROM valid_edits WHERE list_contains(present, '{field}')"""
    for field in EDITABLE_CELLS
)

EDIT_CONFLICTS_SQL = f"""{TABLES_SQL}
SELECT household_id, id AS txn_id, field, count(*) AS edit_count, count(DISTINCT value) AS value_count,
       max(c.edit_no) AS last_edit_no, max(w.edit_no) > last_edit_no AS discarded
FROM ({_EDIT_VALUES_SQL}) c JOIN {latest_per_transaction("valid_edits", "edit_no")} w USING (household_id, id)
GROUP BY household_id, id, field HAVING value_count > 1 OR discarded
"""

REVIEW_CYCLE_SQL = f"""{TABLES_SQL}
SELECT household_id, year(day)::INT AS txn_year, group_name, count(*) AS txn_count, sum(money) AS net_amount,
       count(*) FILTER (is_open) AS open_reviews
FROM {with_parsed_columns(_apply_edits_sql(with_parsed_columns("refreshed"), "row_no", "accepted_edits"))}
WHERE day IS NOT NULL AND money IS NOT NULL GROUP BY ALL
"""


def _three_way_merge_sql(cell: str) -> str:
    edit, base, remote = (normalize_field(cell, f"{alias}.{cell}") for alias in "elr")
    is_set = f"({clean(f'e.{cell}')} IS NOT NULL OR '{cell}' NOT IN ('hidden', 'notes', 'needs_review'))"
    return f"""
    SELECT edit_no, '{cell}' AS field, household_id, id AS txn_id, row_no, page_id, nullif(e.{cell}, '') AS edit_value,
           nullif(l.{cell}, '') AS base_value, nullif(r.{cell}, '') AS remote_value,
           CASE WHEN row_no IS NULL OR page_id IS NULL THEN 'unchecked'
                WHEN {edit} IS NOT DISTINCT FROM {remote} THEN 'agreed'
                WHEN {remote} IS NOT DISTINCT FROM {base} THEN 'send'
                WHEN {edit} IS NOT DISTINCT FROM {base} THEN 'stale' ELSE 'conflict' END AS verdict
    FROM valid_edits e LEFT JOIN current_rows l USING (household_id, id) LEFT JOIN pulled r USING (household_id, id)
    WHERE NOT delivered AND list_contains(present, '{cell}') AND {is_set}"""


REBASE_PENDING_EDITS_SQL = f"""{TABLES_SQL},
pulled AS {latest_per_transaction("results", "page_id", "result_no")}
SELECT *, bool_or(verdict = 'conflict') OVER (PARTITION BY edit_no) AS held
FROM ({" UNION ALL ".join(map(_three_way_merge_sql, EDITABLE_CELLS))})
"""


def _case_by_field(field_exprs: dict[str, str]) -> str:
    return (
        "CASE field "
        + " ".join(f"WHEN '{field}' THEN {expr}" for field, expr in field_exprs.items())
        + " END"
    )


_IS_NOOP_TEMPLATE = "(field IN ('hidden', 'notes', 'needs_review') AND {} IS NULL)"
_INVALID_OLD_VALUE_CHECKS = {
    field: invalid(field, "old_value") for field in PARSERS
} | {
    "category": f"{clean('old_value')} NOT IN (SELECT name FROM known_categories)",
    "tags": f"NOT list_has_all((SELECT list(name) FROM known_tags), {split_tags('old_value')})",
}
_UNCHANGED_VALUE_CHECKS = {
    field: f"{normalize_field(field, 'old_value')} IS NOT DISTINCT FROM {normalize_field(field, 'new_value')}"
    for field in EDITABLE_CELLS
}

UNDO_LAST_BATCH_SQL = f"""{TABLES_SQL},
counting AS (SELECT *, max(batch_id) OVER (PARTITION BY household_id) AS latest FROM valid_edits WHERE delivered),
writes AS (
    SELECT household_id, id, field, batch_id, edit_no, batch_id = latest AS is_latest,
           {_case_by_field({field: field for field in EDITABLE_CELLS})} AS written
    FROM (SELECT *, unnest({EDITABLE_CELLS}) AS field FROM counting)
    WHERE list_contains(present, field) AND NOT {_IS_NOOP_TEMPLATE.format(clean("written"))}
    QUALIFY row_number() OVER (
        PARTITION BY household_id, id, field, is_latest ORDER BY batch_id DESC, edit_no DESC) = 1),
changes AS (
    SELECT household_id, id AS txn_id, field, n.batch_id, n.edit_no, nullif(n.written, '') AS new_value,
           nullif(if(o.edit_no IS NULL, {_case_by_field({field: f"c.{field}" for field in EDITABLE_CELLS})}, o.written), '')
               AS old_value,
           if(o.edit_no IS NOT NULL, 'edit', if(c.row_no IS NOT NULL, 'ledger', 'none')) AS old_source
    FROM (FROM writes WHERE is_latest) n LEFT JOIN (FROM writes WHERE NOT is_latest) o USING (household_id, id, field)
    LEFT JOIN current_rows c USING (household_id, id))
SELECT *, CASE WHEN old_source = 'none' THEN 'unknown' WHEN {_case_by_field(_UNCHANGED_VALUE_CHECKS)} THEN 'unchanged'
               WHEN {_case_by_field(_INVALID_OLD_VALUE_CHECKS)} OR {_IS_NOOP_TEMPLATE.format(clean("old_value"))} THEN 'stuck'
               ELSE 'undo' END AS verdict
FROM changes
"""
