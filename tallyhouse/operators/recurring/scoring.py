"""Derive cadence, confidence, priority and recommended action from series metrics.

Every step before the final ranking is a row-level transformation on one row per series and requires no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import collection_literal
from tallyhouse.functions.matching import matches_any
from tallyhouse.functions.numbers import round_score
from tallyhouse.operators.cleaning import evaluate_once
from tallyhouse.operators.ordered import top_n_per_group
from tallyhouse.operators.recurring.options import RecurringOptions
from tallyhouse.operators.recurring.series import with_derived_columns
from tallyhouse.schema import HOUSEHOLD

DAYS_PER_MONTH = 30.4375

# Standard cadences: (expected days between payments, tolerance in days, payments per year).
CADENCE_BANDS = {
    "Weekly": (7, 2, 52),
    "Biweekly or Semimonthly": (14, 4, 26),
    "Monthly": (DAYS_PER_MONTH, 10, 12),
    "Every 2 Months": (61, 14, 6),
    "Quarterly": (91, 21, 4),
    "Semiannual": (182, 35, 2),
    "Annual": (365, 70, 1),
}
FREQUENT_CADENCE = "Frequent Monthly Spend"

# Keywords in a group or category name that indicate how controllable a cost is. Matched as substrings.
KEYWORDS = {
    "is_subscription": (
        "subscription",
        "software",
        "saas",
        "cloud",
        "hosting",
        "storage",
        "streaming",
        "membership",
        "gym",
        "fitness",
        "phone",
        "wireless",
        "internet",
        "utilities",
    ),
    "is_negotiable": (
        "insurance",
        "utility",
        "utilities",
        "internet",
        "phone",
        "wireless",
        "bank",
        "fee",
        "interest",
        "loan",
        "rent",
        "mortgage",
    ),
    "is_shopping": (
        "shopping",
        "retail",
        "amazon",
        "household",
        "restaurants",
        "dining",
        "coffee",
        "delivery",
        "groceries",
        "grocery",
        "gas",
        "fuel",
        "rideshare",
        "transport",
        "travel",
    ),
    "is_low_control": ("tax", "tuition", "medical", "health", "donation", "charity"),
}

SAVING_PERCENTAGES = (10, 25, 50, 100)
SAVING_COLUMNS = tuple(f"saving_{percentage}" for percentage in SAVING_PERCENTAGES)

_IS_MONTHLY_SQL = f"cadence in ('Monthly', '{FREQUENT_CADENCE}')"
_IS_HABIT_SQL = "stability = 'Variable' and coverage >= 0.45D"
_HAS_PRICE_INCREASE_SQL = "price_change > 0.15D"

# Each rule is (condition, optimization type, action code). The first matching rule applies.
ACTION_RULES = (
    ("status = 'Possibly Ended'", "Stale Recurring Charge", "confirm_ended"),
    (_HAS_PRICE_INCREASE_SQL, "Price Increase Review", "check_price"),
    (
        f"{_IS_MONTHLY_SQL} and stability <> 'Variable' and is_subscription",
        "Subscription or Plan",
        "cancel_or_downgrade",
    ),
    ("is_negotiable", "Negotiation or Shopping", "renegotiate"),
    (_IS_HABIT_SQL, "Usage or Habit Cap", "cap_spend"),
    ("is_shopping and coverage >= 0.35D", "Habit-Like Spend", "cap_spend"),
    ("annual_spend >= 1200", "High-Dollar Recurring Spend", "review_vendor"),
    (
        f"{_IS_MONTHLY_SQL} and stability = 'Stable'",
        "Recurring Expense Review",
        "confirm_in_use",
    ),
    ("true", "Recurring Expense Review", "general_review"),
)

ADVICE = {
    "confirm_ended": "The payments seem to have stopped; make sure the contract has ended too.",
    "check_price": "This costs clearly more than at first; find out why and ask for the old price.",
    "cancel_or_downgrade": "Decide whether the plan still earns its price, or whether a smaller one would do.",
    "renegotiate": "Get a competing offer and ask the provider to match it.",
    "cap_spend": "These payments add up quietly; give them a monthly limit.",
    "review_vendor": "The yearly sum is large enough that comparing suppliers will pay off.",
    "confirm_in_use": "The same amount leaves every month; check that someone still uses what it buys.",
    "general_review": "Look through the recent payments and decide whether they should continue.",
}


def with_cadence(series: DataFrame) -> DataFrame:
    """Add the cadence that best fits the median payment gap, and score how closely the payments follow it."""
    band_structs = ", ".join(
        f"struct(1 - abs(median_gap - {days}D) / {tolerance} as fit, {-index} as precedence, "
        f"'{name}' as name, {payments}D as payments)"
        for index, (name, (days, tolerance, payments)) in enumerate(
            CADENCE_BANDS.items()
        )
    )
    return with_derived_columns(
        series,
        _band=f"greatest({band_structs})",
        _regularity="1 - least(gap_cv, 1)",
        cadence=f"""case when txn_count = 1 then 'One-off'
                         when median_gap = 0 then 'Same-day cluster'
                         when _band.fit > 0 then _band.name
                         when coverage >= 0.45D then '{FREQUENT_CADENCE}'
                         else 'Every ' || bigint(bround(median_gap)) || ' Days' end""",
        _unnamed=f"median_gap > 0 and _band.fit <= 0 and cadence <> '{FREQUENT_CADENCE}'",
        payments_per_year="""case when median_gap = 0 then 0D when _unnamed then 365 / median_gap
                                  when _band.fit > 0 then _band.payments else 12D end""",
        expected_gap="if(_unnamed, median_gap, try_divide(365, payments_per_year))",
        _fit="""case when _unnamed then 0.35D * _regularity when _band.fit > 0 then _band.fit
                     else least(1, coverage) end""",
        _floor=f"if({_IS_MONTHLY_SQL}, 0.8D * least(1, coverage / 0.75D), 0D)",
        cadence_score="if(median_gap = 0, 0D, greatest(0.65D * _fit + 0.35D * _regularity, _floor))",
    ).drop("_band", "_regularity", "_unnamed", "_fit", "_floor")


def with_annual_spend(series: DataFrame) -> DataFrame:
    """Add projected annual spend, floored at the trailing twelve-month total, and the savings at each percentage."""
    projected_df = with_derived_columns(
        series,
        _by_habit=f"payments_per_year = 0 or cadence = '{FREQUENT_CADENCE}'",
        _projection="if(_by_habit, 12 * recent_average, typical_amount * payments_per_year)",
        annual_spend="greatest(_projection, double(trailing_12))",
    ).drop("_by_habit", "_projection")
    saving_tiers = zip(SAVING_COLUMNS, SAVING_PERCENTAGES, strict=True)
    return projected_df.withColumns(
        {
            name: F.expr(f"annual_spend * {percentage / 100}D")
            for name, percentage in saving_tiers
        }
    )


def with_confidence(series: DataFrame, options: RecurringOptions) -> DataFrame:
    """Add each charge's activity status and a confidence score from 0 to 100 that it is recurring."""
    signals_df = with_derived_columns(
        series,
        status=f"""case when idle_days <= 1.5D * expected_gap + 14 then 'Active'
                        when idle_days <= coalesce(2.5D * expected_gap + 30, {30 * options.recent_months}) then 'Watch'
                        else 'Possibly Ended' end""",
        recency=f"""greatest(1 - least(idle_days / {DAYS_PER_MONTH * options.recent_months}D, 1),
                             case status when 'Active' then 0.65D when 'Watch' then 0.35D else 0D end)""",
        amount_signal=f"""greatest(1 - 0.4D * least(amount_cv / {2.5 * options.amount_tolerance}D, 1),
                                   if(cadence = '{FREQUENT_CADENCE}' and stability = 'Variable', 0.75D, 0D))""",
    )
    weighted_score = F.expr(
        "45 * cadence_score + 25 * recency + 20 * least(1, txn_count / 12) + 10 * amount_signal"
    )
    return evaluate_once(signals_df, confidence=round_score(weighted_score, 1))


def with_controllability(
    series: DataFrame, keywords: Mapping[str, Sequence[str]] = KEYWORDS
) -> DataFrame:
    """Score how easily a charge can be reduced, based on keywords in its group name and main category."""
    search_text = F.concat_ws(" ", "group_name", "main_category")
    return with_derived_columns(
        series.withColumns(
            {flag: matches_any(search_text, terms) for flag, terms in keywords.items()}
        ),
        category_score="""case when is_subscription or is_negotiable then 1D when is_shopping then 0.85D
                               when is_low_control then 0.55D else 0.75D end""",
    )


def with_opportunity_score(series: DataFrame) -> DataFrame:
    """Weight annual spend by confidence, recency and controllability to derive an opportunity score and priority."""
    scored_df = with_derived_columns(
        series,
        _score=f"""annual_spend * (confidence / 100) * (0.65D + 0.35D * recency) * category_score
                   * (0.9D + 0.1D * category_focus) * if({_IS_HABIT_SQL}, 1.1D, 1D) * if({_HAS_PRICE_INCREASE_SQL}, 1.1D, 1D)""",
        priority="""case when confidence >= 65 and (_score >= 500 or annual_spend >= 1200) then 'High'
                         when confidence >= 50 and (_score >= 150 or annual_spend >= 300) then 'Medium'
                         else 'Watch' end""",
    )
    rounded_cols = {
        "opportunity_score": round_score("_score", 2),
        "estimated_annual": round_score("annual_spend", 2),
    }
    return evaluate_once(scored_df, **rounded_cols).drop("_score")


def with_recommended_action(series: DataFrame) -> DataFrame:
    """Add the optimization type, action code and advice from the first matching action rule."""
    when_clauses = " ".join(
        f"when {condition} then array('{kind}', '{action}')"
        for condition, kind, action in ACTION_RULES
    )
    actions_df = with_derived_columns(
        series,
        _rule=f"case {when_clauses} end",
        optimization_type="_rule[0]",
        action_code="_rule[1]",
    )
    advice = F.try_element_at(
        collection_literal(ADVICE, "map<string,string>"), "action_code"
    )
    return actions_df.drop("_rule").withColumn("advice", advice)


def rank_candidates(series: DataFrame, options: RecurringOptions) -> DataFrame:
    """Return the top N series per household that meet the confidence and spend thresholds, ranked in ``pos``."""
    meets_confidence = F.col("confidence") >= options.min_confidence
    eligible_df = series.filter(
        meets_confidence & (F.col("estimated_annual") >= options.min_annual_spend)
    )
    priority_rank = F.expr("array_position(array('High', 'Medium', 'Watch'), priority)")
    order = [
        priority_rank,
        F.desc("opportunity_score"),
        F.desc("estimated_annual"),
        "merchant",
        options.selected_column,
    ]
    return with_derived_columns(
        top_n_per_group(eligible_df, [HOUSEHOLD], order, options.top),
        selection_type=f"'{options.selection_type}'",
        selection_match=options.selected_column,
        candidate_id="concat_ws(' | ', merchant, selection_type, selection_match)",
    )
