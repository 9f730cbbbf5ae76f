"""DuckDB SQL equivalents of the plans in :mod:`tallyhouse.plans.streams`, processing all rows as a single batch."""

from tallyhouse.plans.common_sql import (
    CELLS,
    EDITABLE_CELLS,
    TABLES_SQL,
    clean,
    fold,
    latest_per_transaction,
    cast_fields,
)

EXPORT_TRANSACTIONS_STREAM_SQL = f"""{TABLES_SQL}
SELECT unnest(if(is_open, ['ledger', 'queue'], ['ledger'])) AS sink, household_id, page_id, result_no,
       {cast_fields("r")}
FROM results r WHERE pull_kind = 'full'
"""

REFRESH_UNREVIEWED_STREAM_SQL = f"""{TABLES_SQL}
SELECT household_id, row_no, page_id, {cast_fields("r")} FROM refreshed r
"""

STREAM_GROUP_NET_SQL = f"""{TABLES_SQL}
SELECT household_id, year(day)::INT AS txn_year, group_name, count(*) AS txn_count, sum(money) AS net_amount
FROM {latest_per_transaction("results", "page_id", "result_no")} WHERE day IS NOT NULL AND money IS NOT NULL GROUP BY ALL
"""

STREAM_REVIEW_BATCH_SQL = f"""{TABLES_SQL}
SELECT household_id, page_id, term, id AS txn_id, {cast_fields("r", CELLS[1:])}
FROM results r JOIN terms ON list_name = 'merchants' AND contains({fold("r.merchant")}, lower(term))
WHERE id IS NOT NULL AND is_open
QUALIFY row_number() OVER (PARTITION BY household_id, id ORDER BY page_id, result_no, line_no) = 1
"""

_LAST_WRITTEN_FIELDS = ", ".join(
    (
        f"""coalesce(arg_max([e.{field}], batch_id) FILTER (list_contains(present, '{field}')), [min(l.{field})])[1]
        AS {field}"""
        if field in EDITABLE_CELLS
        else f"min(l.{field}) AS {field}"
    )
    for field in CELLS
)

STREAM_APPLY_EDITS_SQL = f"""{TABLES_SQL},
effective AS (
    FROM valid_edits QUALIFY row_number() OVER (PARTITION BY batch_id, household_id, id ORDER BY edit_no DESC) = 1)
SELECT row_no, household_id, count(edit_no) AS edits_applied, {_LAST_WRITTEN_FIELDS}
FROM ledger l LEFT JOIN effective e USING (household_id, id) GROUP BY row_no, household_id
"""

STREAM_EDIT_DELIVERY_SQL = """
SELECT e.edit_no, household_id, batch_id,
       if(count(ack_id) = 0, 'overdue', if(bool_or(ok), 'confirmed', 'failed')) AS outcome,
       count(DISTINCT ack_id) AS timely_acks, min(epoch_us(acked_at) - epoch_us(submitted_at)) FILTER (ok) // 1000
           AS wait_ms
FROM edit_rows e LEFT JOIN delivery_acks a
    ON a.edit_no = e.edit_no AND epoch_us(acked_at) - epoch_us(submitted_at) BETWEEN 0 AND 3600000000
GROUP BY ALL
"""

STREAM_SERIES_STATE_SQL = f"""{TABLES_SQL}
SELECT household_id, {clean("merchant")} AS merchant, count(*) AS txn_count,
       count(DISTINCT date_trunc('month', day))::INT AS months_seen, -sum(money) AS total_spend, min(day) AS first_date,
       max(day) AS last_date, -last(money ORDER BY day, row_no) AS last_amount,
       last_date + ceil((last_date - first_date) / (txn_count - 1))::INT AS next_expected
FROM ledger WHERE day IS NOT NULL AND money < 0 AND {clean("merchant")} IS NOT NULL AND is_hidden IS NOT true
GROUP BY 1, 2 HAVING months_seen >= 3
"""
