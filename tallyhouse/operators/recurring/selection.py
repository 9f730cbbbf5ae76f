"""Filter the ledger to the expenses included in a recurring-spend analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import is_true, parse_amount, parse_date
from tallyhouse.functions.literals import collection_literal
from tallyhouse.functions.matching import matches_any_regex, name_regex, wildcard_regex
from tallyhouse.functions.text import (
    trim_to_null,
    label,
    normalize_text,
    normalize_term,
)
from tallyhouse.operators.cleaning import (
    evaluate_once,
    drop_hidden_rows,
    with_labels,
    with_types,
    filter_valid_rows,
)
from tallyhouse.operators.dimensions import attach_group, only_grouped
from tallyhouse.operators.keyed import look_up
from tallyhouse.operators.ordered import with_group_totals
from tallyhouse.operators.recurring.options import RecurringOptions
from tallyhouse.runtime.sizing import share
from tallyhouse.schema import BLANK, LEDGER_FIELDS, HOUSEHOLD, UNMAPPED_GROUP
from tallyhouse.sources.terms import TermLine

EXPENSE_COLUMNS = "row_no household_id merchant group_name anchor_date txn_date account category flow".split()
SCREENING_VERDICTS = (
    "missing_columns",
    "unusable",
    "too_old",
    "hidden",
    "not_expense",
    "not_selected",
    "analyzed",
)


def get_anchor_dates(ledger: DataFrame) -> DataFrame:
    """Return each household's row count and ``anchor_date``, the date of its latest non-zero transaction.

    The anchor date replaces the current date, so the same export produces the same report whenever it is run.
    It is computed before any other filter is applied.
    """
    valid_date = F.when(parse_amount("amount") != 0, parse_date("txn_date"))
    return ledger.groupBy(HOUSEHOLD).agg(
        F.count("*").alias("rows_read"), F.max(valid_date).alias("anchor_date")
    )


def _build_regexes(terms: Sequence[TermLine], options: RecurringOptions) -> list[str]:
    to_regex = name_regex if options.selection == "groups" else wildcard_regex
    return [to_regex(term.text) for term in terms]


def _get_payee() -> Column:
    return F.coalesce(
        F.nullif(trim_to_null("merchant"), F.lit(BLANK)), label("raw_name")
    )


def _is_expense(options: RecurringOptions) -> Column:
    return F.expr("amount < 0" if options.expense_sign == "negative" else "amount > 0")


def _is_recent(options: RecurringOptions) -> Column:
    return F.expr(f"txn_date >= add_months(anchor_date, -{options.lookback_months})")


def _filter_selected_rows(
    ledger: DataFrame,
    categories: DataFrame,
    terms: Sequence[TermLine],
    options: RecurringOptions,
) -> DataFrame:
    regexes = _build_regexes(terms, options)
    include_unmapped = any(
        normalize_term(term.text) == normalize_term(UNMAPPED_GROUP) for term in terms
    )
    if options.selection == "groups" and not include_unmapped:
        return only_grouped(
            ledger, categories, where=matches_any_regex("group_name", regexes)
        )
    return attach_group(ledger, categories).filter(
        matches_any_regex(label(options.selected_column), regexes)
    )


def get_recent_expenses(
    ledger: DataFrame,
    categories: DataFrame,
    anchors: DataFrame,
    options: RecurringOptions,
    terms: Sequence[TermLine] | None = None,
) -> DataFrame:
    """Return expenses in the lookback period, optionally filtered to the groups or categories matching ``terms``.

    ``flow`` is the absolute amount. A missing merchant falls back to the bank statement text (``raw_name``).
    """
    df = (
        attach_group(ledger, categories)
        if terms is None
        else _filter_selected_rows(ledger, categories, terms, options)
    )
    df = filter_valid_rows(
        df if options.include_hidden else drop_hidden_rows(df), "txn_date", "amount"
    )
    expenses_df = df.filter(_is_expense(options)).withColumns(
        {"merchant": _get_payee(), "flow": F.abs("amount")}
    )
    recent_df = look_up(expenses_df, anchors, [HOUSEHOLD], "inner").filter(
        _is_recent(options)
    )
    return with_labels(recent_df, ("account", "category")).select(
        *EXPENSE_COLUMNS, "amount", "txn_id", "tags", "notes"
    )


def screen_records(
    records: DataFrame,
    categories: DataFrame,
    terms: Sequence[TermLine],
    options: RecurringOptions,
) -> DataFrame:
    """Label each ledger file record with the first of the ``SCREENING_VERDICTS`` that applies.

    The checks mirror :func:`get_recent_expenses`, with one anchor date per file. ``cells`` preserves the raw record.
    """
    typed_df = with_types(
        records.withColumn("cells", F.struct(*LEDGER_FIELDS)), ("txn_date", "amount")
    )
    is_valid = F.isnotnull("txn_date") & (F.col("amount") != 0).eqNullSafe(True)
    anchored_df = with_group_totals(
        typed_df, ["file_id"], anchor_date=F.max(F.when(is_valid, F.col("txn_date")))
    )
    conditions = [
        F.col("missing_required") != "",
        ~is_valid,
        ~_is_recent(options),
        is_true("hidden") & F.lit(not options.include_hidden),
        ~_is_expense(options),
        ~matches_any_regex(
            label(options.selected_column), _build_regexes(terms, options)
        ),
        F.lit(True),
    ]
    verdict = F.coalesce(*map(F.when, conditions, SCREENING_VERDICTS)).alias("verdict")
    output_cols = [
        "txn_id",
        "txn_date",
        "amount",
        _get_payee().alias("merchant"),
        "group_name",
        "anchor_date",
    ]
    return attach_group(anchored_df, categories).select(
        "file_id", "record_no", HOUSEHOLD, *output_cols, verdict, "cells"
    )


def audit_terms(
    counts: DataFrame, terms: Sequence[TermLine], options: RecurringOptions
) -> DataFrame:
    """Return the values each term matches per household, given the expense ``txn_count`` by group or category.

    An unmatched term produces one row with an empty ``matched_value``.
    """
    value_col = F.col(options.selected_column).alias("matched_value")
    counts_df = share(
        counts.groupBy(HOUSEHOLD, value_col).agg(F.sum("txn_count").alias("txn_count"))
    )
    # Group and category names repeat across households, so deduplicate them before regex matching.
    distinct_df = evaluate_once(
        counts_df.select("matched_value").distinct(),
        _text=normalize_text("matched_value"),
    )
    regexes = collection_literal(_build_regexes(terms, options), "array<string>")
    match_indices = F.array_compact(
        F.transform(
            regexes, lambda regex, index: F.when(F.rlike("_text", regex), index)
        )
    )
    joined_df = look_up(
        counts_df,
        distinct_df.select("matched_value", match_indices.alias("places")),
        ["matched_value"],
        "inner",
    )
    matched_df = joined_df.select(
        *counts_df.columns, F.explode("places").alias("place")
    )
    term_index = F.explode(
        collection_literal(list(range(len(terms))), "array<int>")
    ).alias("place")
    unmatched_df = (
        counts_df.select(HOUSEHOLD)
        .distinct()
        .select(
            HOUSEHOLD,
            F.lit("").alias("matched_value"),
            F.lit(0).alias("txn_count"),
            term_index,
        )
        .join(
            matched_df.select(HOUSEHOLD, "place").distinct(),
            [HOUSEHOLD, "place"],
            "left_anti",
        )
    )
    terms_array = collection_literal(
        [term._asdict() for term in terms], "array<struct<line_no:bigint,text:string>>"
    )
    return (
        matched_df.unionByName(unmatched_df)
        .withColumn("line", F.get(terms_array, "place"))
        .selectExpr(
            HOUSEHOLD,
            f"'{options.term_list}' as list_name",
            "line.line_no",
            "line.text as term",
            "matched_value",
            "txn_count",
        )
    )
