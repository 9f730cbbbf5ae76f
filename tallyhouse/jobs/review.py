"""Jobs that build the batch of transactions for manual review and editing."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import EmptySelectionError, SetupError
from tallyhouse.functions.user_columns import has_user_columns
from tallyhouse.jobs.outputs import JobResult, Outputs, count_by_value
from tallyhouse.operators import review
from tallyhouse.operators.cleaning import conform_schema
from tallyhouse.operators.keyed import filter_rows_with_id, look_up
from tallyhouse.operators.merchants import recognition
from tallyhouse.operators.merchants.term_cover import compute_term_cover
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import HEADERS, HOUSEHOLD, TXN_KEY
from tallyhouse.sources.books import CATEGORIES, ID_REQUESTS, Books
from tallyhouse.sources.files import read_export
from tallyhouse.sources.formats import is_partitioned_by_layout, read_csv, with_headers
from tallyhouse.sources.terms import Terms, count_terms

BATCH_FILE = "review_batch.csv"

# Leading columns of a batch file. source_no is the row number in the source queue or ledger.
_BATCH_POSITION_TYPES = {
    HOUSEHOLD: "bigint",
    "pos": "bigint",
    "run_no": "int",
    "source_no": "bigint",
}


def read_batch(books: Books) -> DataFrame | None:
    """Read the stored review batch, including appended runs. Return None if no batch exists."""

    def read_run(folder: str) -> DataFrame:
        if is_partitioned_by_layout(books.spark, folder):
            return read_export(books.spark, folder, list(_BATCH_POSITION_TYPES))
        return read_csv(books.spark, folder, keep_empty=True)

    run_dfs = [
        conform_schema(
            read_run(run.folder), [*_BATCH_POSITION_TYPES, "txn_id"], BATCH_FILE
        )
        for run in books.stored(BATCH_FILE).current()
    ]
    if not run_dfs:
        return None
    batch_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), run_dfs)
    return batch_df.withColumns(
        {
            name: F.col(name).cast(data_type)
            for name, data_type in _BATCH_POSITION_TYPES.items()
        }
    )


def _format_batch_file(batch_df: DataFrame, order: str, run_no: int = 1) -> DataFrame:
    numbered_df = batch_df.withColumnRenamed(order, "source_no").withColumn(
        "run_no", F.lit(run_no)
    )
    return with_headers(
        numbered_df.orderBy(HOUSEHOLD, "pos"), list(_BATCH_POSITION_TYPES)
    )


def _offset_positions(batch_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Offset the batch's positions by each household's maximum position in ``staged_df``."""
    max_positions_df = staged_df.groupBy(HOUSEHOLD).agg(F.max("pos").alias("_end"))
    return (
        look_up(batch_df, max_positions_df, [HOUSEHOLD])
        .withColumn("pos", F.expr("pos + coalesce(_end, 0)"))
        .drop("_end")
    )


def load_term_lists(
    books: Books, filter_type: Sequence[str] = ("all",)
) -> dict[str, Terms]:
    """Load the named search term lists, or all four if ``all`` is given."""
    list_names = [filter_type] if isinstance(filter_type, str) else filter_type
    return {
        name: books.search_terms(name)
        for name in (review.DIMENSIONS if "all" in list_names else list_names)
    }


def _load_search_table(
    books: Books, scan: str, review_filter: review.ReviewFilter
) -> tuple[DataFrame, str]:
    """Return the table to search and its sort column, validating that it has the columns the filter requires."""
    if scan not in ("queue", "ledger"):
        raise SetupError(f"scan must be 'queue' or 'ledger', not {scan!r}")
    read_table, order = (
        (books.queue, "queue_no") if scan == "queue" else (books.ledger, "row_no")
    )
    required_columns = [
        "txn_id",
        *(dimension for dimension in review_filter.dimensions if dimension != "group"),
    ]
    if (
        "group" in review_filter.dimensions
        and "category" not in required_columns
        and not has_user_columns(read_table())
    ):
        required_columns.append("category")
    return read_table(required_columns), order


def build_review_batch(
    books: Books,
    *,
    scan: Literal["queue", "ledger"] = "queue",
    filter_type: Sequence[str] = ("all",),
    terms: Sequence[str] = (),
    exact: bool = False,
    case_sensitive: bool = False,
    write_mode: Literal["overwrite", "append"] = "overwrite",
    dry_run: bool = False,
) -> JobResult:
    """Stage the transactions that match any search term for editing, as a CSV sorted in review order.

    scan: search the review queue or the whole ledger
    filter_type: the term lists to use: merchants, accounts, categories, groups, or all
    terms: search terms that override the contents of those lists
    exact: require an exact match instead of a substring match
    case_sensitive: use case-sensitive matching and sorting
    write_mode: start a new batch, or append the transactions that are not already in the stored batch
    dry_run: report the counts without writing the batch
    """
    if write_mode not in ("overwrite", "append"):
        raise SetupError(
            f"write_mode must be 'overwrite' or 'append', not {write_mode!r}"
        )
    term_lists = {
        name: terms or stored_terms
        for name, stored_terms in load_term_lists(books, filter_type).items()
    }
    review_filter = review.ReviewFilter(term_lists, exact, case_sensitive)
    if not review_filter.dimensions:
        raise EmptySelectionError(
            f"no term is given for {', '.join(review_filter.terms)}"
        )
    source_df, order = _load_search_table(books, scan, review_filter)
    staged_df = read_batch(books) if write_mode == "append" else None
    matches_df = review.review_batch(
        source_df,
        order,
        review_filter,
        books.read(CATEGORIES, optional=True),
        staged_df,
    )
    metrics = {"rows_selected": "count(*)"} | {
        f"{hit_column}s": f"count_if({hit_column})" for hit_column in review.HIT_COLUMNS
    }
    with Outputs(books) as writer:
        writer.measure(source_df, rows_scanned="count(*)")
        batch_df = writer.keep(
            (
                matches_df
                if staged_df is None
                else _offset_positions(matches_df, staged_df)
            ),
            **metrics,
        ).drop(*review.HIT_COLUMNS)
        if not dry_run and staged_df is None:
            writer.write(BATCH_FILE, _format_batch_file(batch_df, order), "csv")
        elif not dry_run:
            previous_run_count = len(books.stored(BATCH_FILE).current())
            writer.patch(
                BATCH_FILE,
                _format_batch_file(batch_df, order, previous_run_count + 1),
                "csv",
            )
    return writer.result(
        batch_df, rows_written=0 if dry_run else writer.figures["rows_selected"]
    )


def _build_requests(
    books: Books, ids: Sequence[str], household_id: int | None
) -> DataFrame:
    if not ids:
        return books.read(ID_REQUESTS, optional=True)
    if household_id is None:
        raise SetupError("an id means something only within a household: name one")
    request_columns = {
        "request_no": F.lit(1),
        HOUSEHOLD: F.lit(household_id).cast("bigint"),
        "id_list": F.lit(" ".join(ids)),
    }
    return books.spark.range(0, 1, 1, 1).withColumns(request_columns)


def copy_requested_rows(
    books: Books, *, ids: Sequence[str] = (), household_id: int | None = None
) -> JobResult:
    """Stage the transactions requested by id, in request order, and report the ids that were not found.

    ids: the transaction ids; defaults to those in the id_requests table
    household_id: the household that the given ids belong to
    """
    ledger_df = books.indexed_ledger()
    requested_df = materialize(
        review.parse_requested_ids(_build_requests(books, ids, household_id))
    )
    if requested_df.isEmpty():
        raise EmptySelectionError("no transaction id is requested")
    metrics = {
        "requested": "count(*)",
        "copied": "count_if(found)",
        "missing": "count_if(not found)",
    }
    with Outputs(books) as writer:
        results_df = writer.keep(
            review.get_rows_for_ids(ledger_df, requested_df), **metrics
        )
        found_df = results_df.filter("found").drop("found", "requested_id")
        missing_df = results_df.filter("not found").select(
            HOUSEHOLD, "pos", "requested_id"
        )
        writer.write(BATCH_FILE, _format_batch_file(found_df, "row_no"), "csv")
        writer.write("missing_ids.csv", missing_df.orderBy(HOUSEHOLD, "pos"), "csv")
    return writer.result(results_df)


def search_ledger(
    books: Books, *, patterns: Sequence[str] = (), case_sensitive: bool = False
) -> JobResult:
    """Write the ledger rows that contain a literal pattern in any column, along with the patterns each row matched.

    patterns: the strings to search for; defaults to the lines of the "patterns" term list, where # is not a comment marker
    case_sensitive: use case-sensitive matching
    """
    search_patterns = patterns or books.search_terms("patterns", comments=False)
    found_df = review.search_cells(
        books.ledger(), search_patterns, case_sensitive=case_sensitive
    )
    with Outputs(books) as writer:
        matches_df = writer.keep(found_df, matches="count(*)")
        report_df = matches_df.orderBy(HOUSEHOLD, "row_no").withColumnRenamed(
            "matched_patterns", "Matched Patterns"
        )
        writer.write(
            "pattern_matches.csv",
            with_headers(report_df, (HOUSEHOLD, "row_no", "Matched Patterns")),
            "csv",
        )
    return writer.result(matches_df, patterns=count_terms(search_patterns))


def recognise_merchants(books: Books) -> JobResult:
    """Match merchant names from all households against all statement texts, and propose a merchant for rows without one.

    Proposals are written as an edit file. Rows whose current merchant is not among the matches are reported separately.
    """
    ledger_df = books.ledger(["txn_id", "merchant", "raw_name"])
    with Outputs(books) as writer:
        names_df = writer.keep(
            recognition.get_merchant_names(ledger_df), names="count(*)"
        )
        results_df = writer.keep(
            recognition.match_merchants(ledger_df, names_df),
            **count_by_value("verdict", recognition.VERDICTS),
        )
        fillable_df = filter_rows_with_id(
            results_df.filter("verdict = 'fill'")
        ).orderBy(HOUSEHOLD, "row_no")
        proposals_df = fillable_df.select(HOUSEHOLD, TXN_KEY, "proposed_merchant")
        writer.write(
            "merchants/edits.csv",
            proposals_df.toDF(HOUSEHOLD, HEADERS["txn_id"], HEADERS["merchant"]),
            "csv",
        )
        writer.write(
            "merchants/differing.csv",
            results_df.filter("verdict = 'differs'").orderBy(HOUSEHOLD, "row_no"),
            "csv",
        )
    return writer.result(results_df)


def propose_merchant_terms(books: Books, *, term_count: int = 20) -> JobResult:
    """Write a term file of the merchant words that cover the most review queue rows, best first.

    term_count: the number of terms to propose
    """
    selected_terms_df = compute_term_cover(books.queue(["merchant"]), term_count)
    with Outputs(books) as writer:
        writer.write(
            "proposed_merchants.txt",
            selected_terms_df.orderBy("round_no").select("term"),
            "text",
        )
        writer.measure(
            selected_terms_df,
            terms="count(*)",
            rows_covered="coalesce(sum(newly_covered), 0)",
        )
    return writer.result(selected_terms_df)
