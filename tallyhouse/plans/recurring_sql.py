"""DuckDB SQL equivalents of the queries in :mod:`tallyhouse.plans.recurring`."""

from tallyhouse.plans.common_sql import TABLES_SQL, amount, day, label, normalize_text


def _round_half_even(value: str, places: int) -> str:
    """Build SQL that rounds to six decimal places, then half-even to ``places`` using integer arithmetic."""
    millionths = f"round(({value}) * 1000000)::HUGEINT"
    step = 10 ** (6 - places)
    round_up = (
        f"(2 * ({millionths} % {step}) + ({millionths} // {step}) % 2 > {step})::INT"
    )
    return f"(({millionths} // {step} + {round_up}) / {10**places})"


def _matches_term(column: str) -> str:
    """Build a SQL predicate for whether a ``terms`` row matches the group or category in ``column``."""
    text = normalize_text(column)
    term = normalize_text("term")
    if column == "group_name":
        return f"list_name = 'recurring_groups' AND {text} = {term}"
    return f"""list_name = 'recurring_categories'
               AND if(regexp_matches(term, '[*?]'), {text} GLOB {term}, contains({text}, {term}))"""


_SPEND_AGGREGATES = """
    sum(flow) AS lookback_spend, sum(if(txn_date >= anchor_date - INTERVAL 12 MONTH, flow, 0)) AS trailing_12,
    sum(if(txn_date >= anchor_date - INTERVAL 6 MONTH, flow, 0))::DOUBLE / 6 AS recent_average"""


def _build_analysis_sql(column: str) -> str:
    """Build the CTEs for every analysis stage, with series keyed by household, merchant and ``column``."""
    key = f"household_id, merchant, {column}"

    def build_top_values_sql(value_column: str) -> str:
        ranked_values = f"list({value_column} ORDER BY n DESC, {value_column}) FILTER ({value_column} <> '(blank)')"
        return f"""(
            SELECT {key}, coalesce(array_to_string(({ranked_values})[:3], ', '), '(blank)') AS listed, max(n) AS most
            FROM (SELECT {key}, {value_column}, count(*) AS n FROM expenses GROUP BY ALL) GROUP BY {key})"""

    return f"""{TABLES_SQL},
usable AS (
    SELECT *, max(day) OVER (PARTITION BY household_id) AS anchor_date FROM ledger
    WHERE day IS NOT NULL AND money <> 0),
spending AS MATERIALIZED (
    SELECT row_no, household_id, if({label("merchant")} = '(blank)', {label("raw_name")}, {label("merchant")})
           AS merchant,
           group_name, anchor_date, day AS txn_date, {label("account")} AS account, {label("category")} AS category,
           -money AS flow
    FROM usable WHERE day >= anchor_date - INTERVAL 36 MONTH AND money < 0 AND is_hidden IS NOT true),
expenses AS MATERIALIZED (FROM spending WHERE EXISTS (FROM terms WHERE {_matches_term(column)})),
payments AS (
    SELECT *, (flow * 100)::BIGINT AS cents, row_number() OVER in_order AS payment_no,
           (txn_date - lag(txn_date) OVER in_order)::INT AS gap_days, flow - lag(flow) OVER in_order AS flow_change
    FROM expenses WINDOW in_order AS (PARTITION BY {key} ORDER BY txn_date, row_no)),
series AS (
    SELECT {key}, min(group_name) AS series_group, count(*) AS txn_count,
           count(DISTINCT date_trunc('month', txn_date))::INT AS months_seen, min(txn_date) AS first_date,
           max(txn_date) AS last_date, (max(anchor_date) - last_date)::INT AS idle_days,
           months_seen / least(36, date_diff('month', first_date, max(anchor_date)) + 1) AS coverage,
           median(gap_days) AS median_gap, coalesce(stddev_pop(gap_days) / nullif(median_gap, 0), 0) AS gap_cv,
           median(cents) / 100 AS typical_amount, avg(cents) / 100 AS mean_amount,
           sqrt(txn_count * sum(cents::HUGEINT * cents) - sum(cents) * sum(cents)) / (txn_count * median(cents))
               AS amount_cv,
           CASE WHEN amount_cv <= 0.2 THEN 'Stable' WHEN amount_cv <= 0.4 THEN 'Slightly Variable' ELSE 'Variable' END
               AS stability,
           arg_min(flow, payment_no) AS first_amount, arg_max(flow, payment_no) AS last_amount,
           (arg_max(cents, payment_no) - arg_min(cents, payment_no)) / arg_min(cents, payment_no) AS price_change,
           {_SPEND_AGGREGATES}
    FROM payments GROUP BY {key} HAVING txn_count >= 3 AND months_seen >= 3),
bands(band, target, tolerance, payments) AS (
    VALUES ('Weekly', 7, 2, 52), ('Biweekly or Semimonthly', 14, 4, 26), ('Monthly', 30.4375, 10, 12),
           ('Every 2 Months', 61, 14, 6), ('Quarterly', 91, 21, 4), ('Semiannual', 182, 35, 2), ('Annual', 365, 70, 1)),
fitted AS (
    SELECT *, 1 - abs(median_gap - target) / tolerance AS band_fit, 1 - least(gap_cv, 1) AS regularity
    FROM series LEFT JOIN bands ON abs(median_gap - target) < tolerance
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY band_fit DESC, target) = 1),
cadences AS MATERIALIZED (
    SELECT *, CASE WHEN median_gap = 0 THEN 'Same-day cluster' WHEN band IS NOT NULL THEN band
                   WHEN coverage >= 0.45 THEN 'Frequent Monthly Spend'
                   ELSE 'Every ' || round_even(median_gap, 0)::INT || ' Days' END AS cadence,
           cadence = 'Frequent Monthly Spend' AS frequent, frequent OR cadence = 'Monthly' AS monthly,
           if(median_gap = 0, 0, coalesce(payments, if(frequent, 12, 365 / median_gap))) AS payments_per_year,
           coalesce(band_fit, if(frequent, least(1, coverage), 0.35 * regularity)) AS fit,
           if(median_gap = 0, 0, greatest(0.65 * fit + 0.35 * regularity,
                                          if(monthly, 0.8 * least(1, coverage / 0.75), 0)))
               AS cadence_score
    FROM fitted),
signals AS MATERIALIZED (
    SELECT *, greatest(if(frequent OR median_gap = 0, 12 * recent_average, typical_amount * payments_per_year),
                       trailing_12::DOUBLE) AS annual_spend,
           CASE WHEN payments_per_year = 0 THEN if(idle_days <= 180, 'Watch', 'Possibly Ended')
                WHEN idle_days <= round(1.5 * 365 / payments_per_year + 14, 9) THEN 'Active'
                WHEN idle_days <= round(2.5 * 365 / payments_per_year + 30, 9) THEN 'Watch'
                ELSE 'Possibly Ended' END AS status,
           greatest(1 - least(idle_days / 182.625, 1), if(status = 'Active', 0.65, if(status = 'Watch', 0.35, 0)))
               AS recency,
           greatest(1 - 0.4 * least(amount_cv / 0.5, 1), if(frequent AND stability = 'Variable', 0.75, 0))
               AS amount_signal
    FROM cadences),
described AS MATERIALIZED (
    SELECT s.*, {_round_half_even("45 * cadence_score + 25 * recency + 20 * least(1, txn_count / 12) + 10 * amount_signal", 1)}
               AS confidence,
           c.listed AS top_categories, a.listed AS top_accounts, split_part(c.listed, ', ', 1) AS main_category,
           c.most / txn_count AS category_focus, lower(series_group || ' ' || main_category) AS words,
           regexp_matches(words, 'subscription|software|saas|cloud|hosting|storage|streaming|membership|gym|fitness|'
                                 || 'phone|wireless|internet|utilities') AS is_subscription,
           regexp_matches(words, 'insurance|utility|utilities|internet|phone|wireless|bank|fee|interest|loan|rent|'
                                 || 'mortgage') AS is_negotiable,
           regexp_matches(words, 'shopping|retail|amazon|household|restaurants|dining|coffee|delivery|groceries|'
                                 || 'grocery|gas|fuel|rideshare|transport|travel') AS is_shopping,
           regexp_matches(words, 'tax|tuition|medical|health|donation|charity') AS is_low_control,
           CASE WHEN is_subscription OR is_negotiable THEN 1 WHEN is_shopping THEN 0.85 WHEN is_low_control THEN 0.55
                ELSE 0.75 END::DOUBLE AS category_score
    FROM signals s JOIN {build_top_values_sql("category")} c USING ({key}) JOIN {build_top_values_sql("account")} a USING ({key})),
scored AS MATERIALIZED (
    SELECT *, annual_spend * confidence / 100 * (0.65 + 0.35 * recency) * category_score * (0.9 + 0.1 * category_focus)
              * if(stability = 'Variable' AND coverage >= 0.45, 1.1, 1) * if(price_change > 0.15, 1.1, 1) AS score,
           CASE WHEN confidence >= 65 AND (score >= 500 OR annual_spend >= 1200) THEN 'High'
                WHEN confidence >= 50 AND (score >= 150 OR annual_spend >= 300) THEN 'Medium'
                ELSE 'Watch' END AS priority,
           {_round_half_even("score", 2)} AS opportunity_score, {_round_half_even("annual_spend", 2)} AS estimated_annual
    FROM described),
candidates AS (
    SELECT *, row_number() OVER (PARTITION BY household_id
                                 ORDER BY priority, opportunity_score DESC, estimated_annual DESC, merchant,
                                 {column}) AS pos
    FROM scored WHERE confidence >= 45 AND estimated_annual >= 50 QUALIFY pos <= 250),
candidate_rows AS (SELECT e.*, opportunity_score FROM expenses e JOIN candidates USING ({key}))
"""


_BY_GROUP_SQL = _build_analysis_sql("group_name")
_SERIES_KEYS = "household_id, merchant, group_name"
_RANKING_COLUMNS = """pos, priority, opportunity_score, estimated_annual, confidence, status, cadence, stability,
              typical_amount, price_change, txn_count, last_date"""

RECURRING_EXPENSE_ROWS_SQL = f"{_BY_GROUP_SQL} SELECT * FROM expenses"

PAYMENT_GAPS_SQL = f"""{_BY_GROUP_SQL}
SELECT row_no, {_SERIES_KEYS}, txn_date, flow, payment_no, gap_days, flow_change FROM payments
"""

RECURRING_SERIES_SQL = f"""{_BY_GROUP_SQL}
SELECT {_SERIES_KEYS}, txn_count, months_seen, first_date, last_date, idle_days, coverage, median_gap, gap_cv FROM series
"""

RECURRING_CADENCE_SQL = f"{_BY_GROUP_SQL} SELECT {_SERIES_KEYS}, cadence, payments_per_year, cadence_score FROM cadences"

RECURRING_AMOUNTS_SQL = f"""{_BY_GROUP_SQL}
SELECT {_SERIES_KEYS}, typical_amount, mean_amount, amount_cv, stability, first_amount, last_amount, price_change,
       lookback_spend, trailing_12, recent_average
FROM series
"""

RECURRING_ANNUAL_SPEND_SQL = f"""{_BY_GROUP_SQL}
SELECT {_SERIES_KEYS}, annual_spend, annual_spend * 0.1 AS saving_10, annual_spend / 4 AS saving_25,
       annual_spend / 2 AS saving_50, annual_spend AS saving_100
FROM signals
"""

RECURRING_CONFIDENCE_SQL = f"""{_BY_GROUP_SQL}
SELECT {_SERIES_KEYS}, status, recency, amount_signal, confidence FROM described
"""

RECURRING_TOP_VALUES_SQL = f"""{_BY_GROUP_SQL}
SELECT {_SERIES_KEYS}, top_categories, top_accounts, main_category, category_focus FROM described
"""

RECURRING_CONTROLLABILITY_SQL = f"""{_BY_GROUP_SQL}
SELECT {_SERIES_KEYS}, is_subscription, is_negotiable, is_shopping, is_low_control, category_score FROM described
"""

RECURRING_OPPORTUNITY_SQL = f"""{_BY_GROUP_SQL}
SELECT {_SERIES_KEYS}, confidence, estimated_annual, opportunity_score, priority FROM scored
"""

RECURRING_CANDIDATES_SQL = f"""{_BY_GROUP_SQL}
SELECT {_SERIES_KEYS}, {_RANKING_COLUMNS}, first_date, months_seen, coverage, idle_days, median_gap, gap_cv, payments_per_year,
       mean_amount, amount_cv, last_amount, recent_average, trailing_12, lookback_spend, top_categories, top_accounts,
       category_focus, category_score
FROM candidates
"""

RECURRING_SPEND_REPORT_SQL = (
    f"{_BY_GROUP_SQL} SELECT {_SERIES_KEYS}, {_RANKING_COLUMNS} FROM candidates"
)

RECURRING_SPEND_BY_CATEGORY_SQL = f"""{_build_analysis_sql("category")}
SELECT household_id, merchant, category, series_group AS group_name, {_RANKING_COLUMNS} FROM candidates
"""

RECURRING_ACTION_PLAN_SQL = f"""{_BY_GROUP_SQL},
decided AS (
    SELECT *, CASE WHEN status = 'Possibly Ended' THEN 1 WHEN price_change > 0.15 THEN 2
                   WHEN monthly AND stability <> 'Variable' AND is_subscription THEN 3 WHEN is_negotiable THEN 4
                   WHEN stability = 'Variable' AND coverage >= 0.45 THEN 5 WHEN is_shopping AND coverage >= 0.35 THEN 6
                   WHEN annual_spend >= 1200 THEN 7 WHEN monthly AND stability = 'Stable' THEN 8 ELSE 9 END AS rule
    FROM candidates),
rules(rule, optimization_type, action_code, advice) AS (VALUES
    (1, 'Stale Recurring Charge', 'confirm_ended',
        'The payments seem to have stopped; make sure the contract has ended too.'),
    (2, 'Price Increase Review', 'check_price',
        'This costs clearly more than at first; find out why and ask for the old price.'),
    (3, 'Subscription or Plan', 'cancel_or_downgrade',
        'Decide whether the plan still earns its price, or whether a smaller one would do.'),
    (4, 'Negotiation or Shopping', 'renegotiate', 'Get a competing offer and ask the provider to match it.'),
    (5, 'Usage or Habit Cap', 'cap_spend', 'These payments add up quietly; give them a monthly limit.'),
    (6, 'Habit-Like Spend', 'cap_spend', 'These payments add up quietly; give them a monthly limit.'),
    (7, 'High-Dollar Recurring Spend', 'review_vendor',
        'The yearly sum is large enough that comparing suppliers will pay off.'),
    (8, 'Recurring Expense Review', 'confirm_in_use',
        'The same amount leaves every month; check that someone still uses what it buys.'),
    (9, 'Recurring Expense Review', 'general_review',
        'Look through the recent payments and decide whether they should continue.'))
SELECT {_SERIES_KEYS}, pos, priority, estimated_annual, optimization_type, action_code, advice
FROM decided JOIN rules USING (rule)
"""

RECURRING_GROUP_SUMMARY_SQL = f"""{_BY_GROUP_SQL}
SELECT household_id, group_name,
       row_number() OVER (PARTITION BY household_id ORDER BY opportunity_score DESC, estimated_annual DESC, group_name)
           AS pos,
       * EXCLUDE (household_id, group_name)
FROM (SELECT household_id, group_name, count(*) AS candidates, count(*) FILTER (priority = 'High') AS high_priority,
             round(sum(c.estimated_annual), 2) AS estimated_annual,
             round(sum({_round_half_even("annual_spend / 4", 2)}), 2) AS saving_25,
             round(sum(c.opportunity_score), 2) AS opportunity_score,
             round(sum(confidence), 1) / count(*) AS mean_confidence,
             array_to_string(list(merchant ORDER BY c.opportunity_score DESC, c.estimated_annual DESC, pos)[:5], ', ')
                 AS top_merchants
      FROM candidates c GROUP BY household_id, group_name)
"""

RECURRING_CATEGORY_SUMMARY_SQL = f"""{_BY_GROUP_SQL}
SELECT household_id, group_name, category,
       row_number() OVER (PARTITION BY household_id
                          ORDER BY trailing_12 DESC, lookback_spend DESC, group_name, category)
           AS pos,
       merchants, txn_count, months_seen, recent_average, trailing_12, lookback_spend, last_date
FROM (SELECT household_id, group_name, category, count(DISTINCT merchant) AS merchants, count(*) AS txn_count,
             count(DISTINCT date_trunc('month', txn_date))::INT AS months_seen, max(txn_date) AS last_date, {_SPEND_AGGREGATES}
      FROM candidate_rows GROUP BY ALL)
"""

RECURRING_MONTHLY_TREND_SQL = f"""{_BY_GROUP_SQL},
dated AS (SELECT *, strftime(txn_date, '%Y-%m') AS txn_month FROM candidate_rows),
totals AS (
    SELECT {_SERIES_KEYS}, sum(flow) AS series_total,
           row_number() OVER (PARTITION BY household_id
                              ORDER BY max(opportunity_score) DESC, sum(flow) DESC, group_name, merchant) AS pos
    FROM dated GROUP BY {_SERIES_KEYS})
SELECT {_SERIES_KEYS}, txn_month, coalesce(sum(flow), 0) AS spend, series_total, pos
FROM totals JOIN (SELECT DISTINCT household_id, txn_month FROM dated) USING (household_id)
LEFT JOIN dated USING ({_SERIES_KEYS}, txn_month) GROUP BY ALL
"""

RECURRING_TRANSACTIONS_SQL = f"""{_BY_GROUP_SQL}
SELECT row_no,
       row_number() OVER (PARTITION BY c.household_id
                          ORDER BY group_name, c.merchant, c.txn_date DESC, flow DESC, row_no)
           AS pos,
       c.merchant || ' | Group | ' || group_name AS candidate_id, c.household_id, c.merchant, group_name, txn_id,
       c.txn_date, c.account, c.category, -flow AS amount, flow, {label("tags")} AS tags, notes
FROM candidate_rows c JOIN ledger_rows USING (row_no)
"""

RECURRING_RUN_SUMMARY_SQL = f"""{_BY_GROUP_SQL},
matched AS (
    SELECT household_id, group_name, min(line_no) AS line_no
    FROM (SELECT DISTINCT household_id, group_name FROM expenses) JOIN terms ON {_matches_term("group_name")} GROUP BY ALL)
SELECT household_id, rows_read,
       (SELECT count(*) FROM expenses x WHERE x.household_id = h.household_id) AS rows_analyzed,
       (SELECT count(*) FROM series x WHERE x.household_id = h.household_id) AS series_count,
       (SELECT count(*) FROM candidates x WHERE x.household_id = h.household_id) AS candidate_count,
       (anchor_date - INTERVAL 36 MONTH)::DATE AS start_date, anchor_date,
       coalesce((SELECT string_agg(group_name, ', ' ORDER BY line_no, group_name)
                 FROM matched x WHERE x.household_id = h.household_id), '') AS matched_groups
FROM (SELECT household_id, count(*) AS rows_read, max(day) FILTER (money <> 0) AS anchor_date
FROM ledger GROUP BY ALL) h
"""

SELECTION_AUDIT_SQL = _BY_GROUP_SQL + " UNION ALL ".join(
    f"""
    SELECT household_id, list_name, line_no, term, if(hit, value, '') AS matched_value, if(hit, n, 0) AS txn_count
    FROM (SELECT *, {column} AS value, {_matches_term(column)} AS hit
          FROM (SELECT household_id, '{list_name}' AS list_name, {column}, count(*) AS n FROM spending GROUP BY ALL)
          JOIN terms USING (list_name))
    QUALIFY hit OR row_number() OVER (PARTITION BY household_id, line_no ORDER BY hit DESC) = 1
    """
    for list_name, column in (
        ("recurring_groups", "group_name"),
        ("recurring_categories", "category"),
    )
)

BILL_CALENDAR_SQL = f"""{_BY_GROUP_SQL},
steps(cadence, step) AS (
    VALUES ('Weekly', INTERVAL 7 DAY), ('Biweekly or Semimonthly', INTERVAL 14 DAY), ('Monthly', INTERVAL 1 MONTH),
           ('Every 2 Months', INTERVAL 2 MONTH), ('Quarterly', INTERVAL 3 MONTH), ('Semiannual', INTERVAL 6 MONTH),
           ('Annual', INTERVAL 12 MONTH)),
turns AS (
    SELECT *, last_date + idle_days AS anchor_date, unnest(range(1, 100)) AS turn
    FROM signals JOIN steps USING (cadence) WHERE status = 'Active')
SELECT {_SERIES_KEYS}, (last_date + step * turn)::DATE AS due_date, cadence, typical_amount AS expected_amount,
       sum(typical_amount) OVER (PARTITION BY household_id ORDER BY due_date) AS needed_by_then
FROM turns WHERE due_date > anchor_date AND due_date <= anchor_date + INTERVAL 12 MONTH
"""

REALISED_SAVINGS_SQL = f"""
WITH reviews AS (
    SELECT household_id, (max({day("txn_date")}) - INTERVAL 12 MONTH)::DATE AS review_date
    FROM ledger_rows WHERE {amount("amount")} <> 0 GROUP BY household_id),
earlier_rows AS (
    SELECT l.* FROM ledger_rows l JOIN reviews USING (household_id) WHERE {day("txn_date")} <= review_date),
earlier AS (
    WITH ledger_rows AS (FROM earlier_rows)
    SELECT {_SERIES_KEYS}, pos AS pos_then, status AS status_then, estimated_annual AS annual_then
    FROM ({RECURRING_SPEND_REPORT_SQL})),
present AS (SELECT {_SERIES_KEYS}, pos AS pos_now FROM ({RECURRING_SPEND_REPORT_SQL})),
since AS (
    SELECT {_SERIES_KEYS}, sum(flow) AS spent FROM ({RECURRING_EXPENSE_ROWS_SQL}) JOIN reviews USING (household_id)
    WHERE txn_date > review_date GROUP BY ALL)
SELECT {_SERIES_KEYS}, review_date, pos_then, status_then, annual_then, pos_now, coalesce(spent, 0) AS spent_since,
       round(annual_then - spent_since, 2) AS saved,
       CASE WHEN pos_then IS NULL THEN 'new' WHEN spent_since = 0 THEN 'stopped' WHEN saved > 0 THEN 'lower'
            WHEN saved < 0 THEN 'higher' ELSE 'same' END AS outcome
FROM (FROM earlier FULL JOIN present USING ({_SERIES_KEYS}))
LEFT JOIN since USING ({_SERIES_KEYS}) JOIN reviews USING (household_id)
"""
