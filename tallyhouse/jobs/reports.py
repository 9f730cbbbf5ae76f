"""Report jobs. Each report is a folder of CSV tables, one per sheet, sorted by household."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import EmptySelectionError, MissingColumnsError, SetupError
from tallyhouse.functions.cells import join_matching_names
from tallyhouse.functions.user_columns import USER_COLUMNS
from tallyhouse.jobs.outputs import JobResult, Outputs, count_by_value
from tallyhouse.jobs.upkeep import read_cleaned_ledger, read_cleaned_rows
from tallyhouse.operators.cleaning import as_written, find_invalid_rows
from tallyhouse.operators.dimensions import category_groups, select_groups
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.operators.recurring import follow_up, views
from tallyhouse.operators.recurring.analysis import RecurringSpend
from tallyhouse.operators.recurring.options import RecurringOptions
from tallyhouse.operators.recurring.selection import SCREENING_VERDICTS, screen_records
from tallyhouse.operators.reports import backlog, business, tags, totals, wide, yearly
from tallyhouse.operators.reports.sheets import LEDGER_SHEETS, TAG_SHEETS
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.sizing import materialize_partitioned, share
from tallyhouse.schema import HOUSEHOLD, MONEY_SUM_TYPE
from tallyhouse.sources import uploads
from tallyhouse.sources.books import ACCOUNTS, CATEGORIES, UPLOADS, Books
from tallyhouse.sources.files import FILE_ORDER
from tallyhouse.sources.terms import to_term_lines

_REPORTED_CELLS = ("txn_date", "amount", "category")


def _sort_by_household(df: DataFrame, *order: str) -> DataFrame:
    return df.orderBy(HOUSEHOLD, *(order or ["pos"]))


def group_net_report(
    books: Books, *, as_of_year: int | None = None, include_unmapped: bool = False
) -> JobResult:
    """Write the net income or expense for each category group and year.

    as_of_year: the year to list first; the others follow in descending order
    include_unmapped: report rows whose category has no group as "Unmapped" instead of dropping them
    """
    ledger = books.ledger(_REPORTED_CELLS)
    categories = books.read(CATEGORIES)
    with Outputs(books) as writer:
        writer.write(
            "quarantine/group_net_rows",
            find_invalid_rows(ledger, ("txn_date", "amount")),
        )
        writer.measure(ledger, rows_read="count(*)")
        writer.measure(category_groups(categories), mappings_loaded="count(*)")
        net_totals = totals.group_net_by_year(
            ledger, categories, as_of_year, include_unmapped=include_unmapped
        )
        report = materialize(net_totals)
        writer.write("group_net_by_year.csv", _sort_by_household(report), "csv")
    return writer.result(report)


def yearly_pivot_report(
    books: Books,
    *,
    years: Sequence[int] = (),
    exclude_groups: Sequence[str] = (),
    exclude_categories: Sequence[str] = (),
) -> JobResult:
    """Write yearly amounts by group, category, merchant, account and tag, with totals.

    years: the year columns in order; defaults to all years present, newest first
    exclude_groups: exclude groups that contain any of these terms
    exclude_categories: exclude categories that contain any of these terms
    """
    ledger = books.ledger(_REPORTED_CELLS)
    categories = books.read(CATEGORIES, optional=True)
    with Outputs(books) as writer:
        amounts = writer.keep(
            yearly.aggregate_yearly_amounts(
                ledger, categories, exclude_groups, exclude_categories
            ),
            rows_read="coalesce(sum(rows), 0)",
            rows_excluded="coalesce(sum(if(excluded, dated_rows, 0)), 0)",
            rows_included="coalesce(sum(if(not excluded, dated_rows, 0)), 0)",
            years=yearly.collect_included_years(),
        )
        years = list(years or map(int, writer.figures["years"].split()))
        report = materialize(yearly.yearly_pivots(amounts, years))
        writer.write_sheets("yearly_pivots", report, LEDGER_SHEETS | TAG_SHEETS)
    return writer.result(report, years=years)


def business_report(
    books: Books,
    *,
    fiscal_year: int,
    include_groups: Sequence[str],
    exclude_groups: Sequence[str] = (),
    from_cleaned: bool = False,
) -> JobResult:
    """Write one year's counts and totals for the selected groups by every dimension, plus the underlying transactions.

    fiscal_year: the calendar year to report
    include_groups: select groups that contain any of these terms; a leading - or ! excludes instead
    exclude_groups: exclude groups that contain any of these terms
    from_cleaned: read the year's cleaned rows from the last clean-ledger run; later changes are not included
    """
    ledger = read_cleaned_rows(books) if from_cleaned else books.ledger(_REPORTED_CELLS)
    categories = books.read(CATEGORIES)
    if not (groups := select_groups(categories, include_groups, exclude_groups)):
        raise EmptySelectionError(
            f"no category group is selected by {list(include_groups)}"
        )
    select_rows = (
        business.typed_business_rows if from_cleaned else business.business_rows
    )
    folder = f"business_{fiscal_year}"
    with Outputs(books) as writer:
        rows = writer.keep(
            select_rows(ledger, categories, groups, fiscal_year),
            transactions="count(*)",
        )
        writer.write_report(
            folder,
            transactions=_sort_by_household(business.build_business_detail(rows)),
        )
        report = materialize(business.build_business_summary(rows, ledger, groups))
        writer.write_sheets(folder, report, LEDGER_SHEETS | TAG_SHEETS)
    return writer.result(report, groups=groups)


def tag_activity_report(
    books: Books,
    *,
    lookback_years: int = 3,
    start_date: date | None = None,
    end_date: date | None = None,
    from_cleaned: bool = False,
) -> JobResult:
    """Write the eight tag report tables: summary, year pivot, three breakdowns and three sorted detail tables.

    lookback_years: number of calendar years to include, counting back from the end date
    start_date: first day to include; overrides lookback_years
    end_date: last day to include; defaults to each household's latest date
    from_cleaned: use the output of the last clean-ledger run, reading only the required years
    """
    if from_cleaned:
        cleaned = read_cleaned_ledger(books)
        date_counts = cleaned.last_dates().withColumnsRenamed(
            {"last_date": "txn_date", "rows_read": "rows"}
        )
    else:
        ledger = books.ledger(["txn_id", "txn_date", "amount", "tags"])
        date_counts = tags.count_rows_by_period(ledger, start_date, end_date)
    writer = Outputs(books)
    date_counts = writer.keep(date_counts, rows_read="coalesce(sum(rows), 0)")
    windows = materialize(
        tags.compute_date_windows(date_counts, lookback_years, start_date, end_date)
    )
    if from_cleaned:
        ledger = as_written(cleaned.rows(windows))
        date_counts = tags.count_rows_by_period(ledger, start_date, end_date)
    num_years = lookback_years
    if start_date:
        max_end_date = windows.agg(F.max("end_date")).first()[0] or start_date
        if start_date > max_end_date:
            raise SetupError(
                f"the start {start_date} lies after the end {max_end_date}"
            )
        num_years = max_end_date.year - start_date.year + 1
    tagged = materialize(tags.get_tagged_rows(ledger, windows))
    with writer:
        writer.measure(
            tags.in_window(date_counts, windows),
            rows_in_window="coalesce(sum(rows), 0)",
        )
        writer.measure(
            tagged,
            rows_tagged="count(distinct row_no)",
            distinct_tags="count(distinct tag)",
        )
        summary = share(tags.build_tag_summary(tagged))
        pivot = tags.build_tag_year_pivot(tagged, num_years)
        writer.write_report(
            "tag_activity",
            summary=_sort_by_household(summary),
            year_pivot=_sort_by_household(pivot),
        )
        writer.write_report("tag_activity", **tags.build_sorted_details(tagged))
        breakdowns = materialize(
            tags.build_tag_breakdowns(tagged).withColumn(
                "sheet", F.expr("'by_' || sheet")
            )
        )
        sheets = {f"by_{sheet}": keys for sheet, keys in tags.BREAKDOWN_SHEETS.items()}
        writer.write_sheets("tag_activity", breakdowns, sheets, fold_keys=False)
    return writer.result(summary)


def backlog_report(books: Books) -> JobResult:
    """Write the backlog of unreviewed transactions: seven summaries, three count matrices and the detail rows."""
    queue = books.queue(["txn_id", "account", "merchant", "category", "amount"])
    with Outputs(books) as writer:
        rows = writer.keep(
            backlog.prepare_backlog_rows(queue, books.read(ACCOUNTS, optional=True)),
            rows_read="count(*)",
        )
        detail = backlog.with_household_total(backlog.build_backlog_detail(rows))
        writer.write_report("backlog", transactions=_sort_by_household(detail))
        report = materialize(backlog.build_backlog_summary(rows))
        writer.write_sheets("backlog", report, backlog.BACKLOG_SHEETS)
        matrices = materialize_partitioned(
            backlog.build_count_matrices(queue), "matrix"
        )
        for matrix in backlog.MATRICES:
            cells = matrices.filter(F.col("matrix") == matrix).drop("matrix")
            writer.write(
                f"backlog/{matrix}_matrix",
                _sort_by_household(cells, "row_pos", "col_key"),
                "csv",
            )
    return writer.result(report)


def build_recurring_analysis(
    books: Books,
    options: RecurringOptions = RecurringOptions(),
    terms: Sequence[str] = (),
    from_cleaned: bool = False,
) -> RecurringSpend:
    """Build the recurring-spend analysis, filtered by ``terms`` or, if none are given, by the options' term list.

    If the ledger has no ID column, each row's zero-based position within its household is used as its ID.
    """
    term_lines = to_term_lines(terms) or books.term_lines(options.term_list)
    categories = books.read(CATEGORIES, optional=True)
    if from_cleaned:
        cleaned = read_cleaned_ledger(books)
        anchors = materialize(cleaned.last_dates().drop("last_date"))
        start_expr = (
            f"add_months(anchor_date, -{options.lookback_months}) as start_date"
        )
        rows = as_written(
            cleaned.rows(
                anchors.selectExpr(HOUSEHOLD, start_expr, "anchor_date as end_date")
            )
        )
        return RecurringSpend(
            rows, categories, term_lines, options, known_anchors=anchors
        )
    try:
        ledger = books.ledger(["txn_id", *_REPORTED_CELLS])
    except MissingColumnsError:
        numbered = with_row_number(
            books.ledger(_REPORTED_CELLS), [HOUSEHOLD], ["row_no"], "_place"
        )
        ledger = numbered.withColumn("txn_id", F.expr("string(_place - 1)")).drop(
            "_place"
        )
    return RecurringSpend(ledger, categories, term_lines, options)


def screen_files(
    books: Books,
    *,
    options: RecurringOptions = RecurringOptions(),
    terms: Sequence[str] = (),
) -> JobResult:
    """Report whether the recurring-spend analysis includes each uploaded ledger record, or why it is excluded.

    Each file is treated as a separate ledger. Included records are written using the ledger schema.

    terms: the group or category terms to analyse; defaults to the recurring_groups or recurring_categories list
    """
    term_lines = to_term_lines(terms) or books.term_lines(options.term_list)
    missing_columns = join_matching_names(
        {column: F.isnull(f"places.{column}") for column in _REPORTED_CELLS}
    )
    parsed_files = uploads.parse_ledger_files(books.read(UPLOADS)).withColumn(
        "missing_required", missing_columns
    )
    records = materialize(
        uploads.extract_all_ledger_records(parsed_files).drop(USER_COLUMNS)
    )
    verdicts = screen_records(
        records, books.read(CATEGORIES, optional=True), term_lines, options
    )
    with Outputs(books) as writer:
        screened = writer.keep(
            verdicts, **count_by_value("verdict", SCREENING_VERDICTS)
        )
        analyzed = with_row_number(
            screened.filter("verdict = 'analyzed'"), [], FILE_ORDER, "row_no"
        )
        incomplete = parsed_files.select(
            "file_id", HOUSEHOLD, "missing_required"
        ).filter("missing_required <> ''")
        writer.write("screened_files/incomplete", incomplete)
        writer.write(
            "screened_files/analyzed",
            analyzed.select("row_no", HOUSEHOLD, "cells.*", *FILE_ORDER),
        )
    return writer.result(screened.drop("cells"))


def recurring_spend_report(
    books: Books,
    *,
    options: RecurringOptions = RecurringOptions(),
    terms: Sequence[str] = (),
    from_cleaned: bool = False,
) -> JobResult:
    """Find each household's recurring expenses, rank them by potential savings, and write seven tables.

    terms: the group or category terms to analyse; defaults to the recurring_groups or recurring_categories list
    from_cleaned: use the output of the last clean-ledger run, reading only the required years
    """
    analysis = replace(
        build_recurring_analysis(books, options, terms, from_cleaned),
        keep=materialize,
        with_cells=True,
    )
    if not analysis.lines:
        raise EmptySelectionError(f"no term is given in {options.term_list}")
    if analysis.expenses.isEmpty():
        raise EmptySelectionError(
            f"no expense matches any of {[line.text for line in analysis.lines]}"
        )
    candidates = analysis.candidates
    rows = analysis.candidate_rows
    with Outputs(books) as writer:
        sheets = {
            "summary": _sort_by_household(
                views.build_settings_table(analysis.run_summary, options)
            ),
            "transactions": _sort_by_household(views.transactions(rows, options)),
            "monthly_trend": _sort_by_household(
                views.monthly_trend(rows, options), "pos", "txn_month"
            ),
            "category_summary": _sort_by_household(
                views.category_summary(rows, options)
            ),
            "group_summary": _sort_by_household(views.group_summary(candidates)),
            "candidates": _sort_by_household(views.build_candidate_sheet(candidates)),
            "action_plan": _sort_by_household(views.action_plan(candidates)),
        }
        writer.write_report(
            "recurring_spend",
            **{name: views.round_for_display(sheet) for name, sheet in sheets.items()},
        )
        writer.measure(analysis.expenses, rows_analyzed="count(*)")
        writer.measure(
            candidates,
            candidates="count(*)",
            high_priority="count_if(priority = 'High')",
        )
    return writer.result(candidates)


def realised_savings_report(
    books: Books,
    *,
    options: RecurringOptions = RecurringOptions(),
    terms: Sequence[str] = (),
) -> JobResult:
    """Compare recurring charges with those ranked a year ago, reporting stopped charges, savings and new charges.

    terms: the group or category terms to analyse; defaults to the recurring_groups or recurring_categories list
    """
    analysis = build_recurring_analysis(books, options, terms)
    if not analysis.lines:
        raise EmptySelectionError(f"no term is given in {options.term_list}")
    analysis = replace(
        analysis, keep=materialize, known_anchors=materialize(analysis.anchors)
    )
    with Outputs(books) as writer:
        comparison = writer.keep(
            follow_up.realised_savings(analysis),
            **count_by_value("outcome", follow_up.OUTCOMES),
        )
        agg_exprs = F.count("*").alias("series"), F.sum(
            F.col("saved").cast(MONEY_SUM_TYPE)
        ).alias("saved")
        outcomes = _sort_by_household(
            comparison.groupBy(HOUSEHOLD, "outcome").agg(*agg_exprs), "outcome"
        )
        sorted_by_rank = comparison.orderBy(
            HOUSEHOLD, F.asc_nulls_last("pos_then"), "pos_now"
        )
        writer.write_report(
            "realised_savings", comparison=sorted_by_rank, outcomes=outcomes
        )
    return writer.result(comparison)


def recurring_run_summary(
    books: Books,
    *,
    options: RecurringOptions = RecurringOptions(),
    terms: Sequence[str] = (),
) -> JobResult:
    """Write only the metrics and options of a recurring-spend run, as a table of settings and values.

    terms: the group or category terms to analyse; defaults to the recurring_groups or recurring_categories list
    """
    summary = materialize(
        replace(
            build_recurring_analysis(books, options, terms), keep=materialize
        ).run_summary
    )
    with Outputs(books) as writer:
        writer.write_report(
            "recurring_spend",
            summary=_sort_by_household(views.build_settings_table(summary, options)),
        )
    return writer.result(summary)


def export_wide_pivots(
    books: Books,
    *,
    width: int = 40,
    household_id: int | None = None,
    options: RecurringOptions = RecurringOptions(),
) -> JobResult:
    """Write the backlog count matrices and the recurring monthly trend as zero-filled grids for a spreadsheet.

    width: maximum number of value columns per panel; wider grids wrap into additional panels below
    household_id: also write this household's grids as regular tables with named columns
    """
    if width < 1:
        raise SetupError("a grid must be at least one column wide")
    trend = views.monthly_trend(
        replace(
            build_recurring_analysis(books, options), keep=materialize
        ).candidate_rows,
        options,
    )
    matrices = materialize(
        backlog.build_count_matrices(
            books.queue(["txn_id", "account", "merchant", "category"])
        )
    )
    cells = materialize(
        wide.matrices_to_cells(matrices).unionByName(wide.trend_to_cells(trend))
    )
    grids = materialize(wide.to_grids(cells, width))
    with Outputs(books) as writer:
        for grid in (*backlog.MATRICES, "monthly_trend"):
            grid_filter = F.col("grid") == grid
            writer.write(
                f"wide_pivots/{grid}",
                _sort_by_household(
                    grids.filter(grid_filter).drop("grid"), "panel", "row_pos"
                ),
                "csv",
            )
            if household_id is not None:
                table = wide.pivot_to_table(
                    cells.filter(grid_filter & (F.col(HOUSEHOLD) == household_id))
                )
                writer.write(f"wide_pivots_{household_id}/{grid}", table, "csv")
    return writer.result(grids)
