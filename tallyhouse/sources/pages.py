"""Parsing of raw finance service responses. Each JSON page holds up to a few hundred nested transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import parse_amount, parse_flag
from tallyhouse.functions.text import empty_as_null
from tallyhouse.schema import HOUSEHOLD
from tallyhouse.sources.json_text import (
    leaves,
    add_type_markers,
    strip_type_markers,
    with_parsed_json,
)

FULL = "full"
UNREVIEWED = "unreviewed"

# Number of results requested per page, by pull kind.
PAGE_SIZES = {FULL: 100, UNREVIEWED: 400}

ARRIVAL_ORDER = ("page_id", "result_no")

_ID_NAME_STRUCT = "struct<id:string,name:string>"
RESULT_SCHEMA = (
    "struct<id:string,date:string,amount:string,plaidName:string,originalName:string,merchantName:string,"
    f"notes:string,hideFromReports:string,needsReview:string,category:{_ID_NAME_STRUCT},merchant:{_ID_NAME_STRUCT},"
    f"account:struct<id:string,displayName:string>,tags:array<{_ID_NAME_STRUCT}>>"
)
_PAGE_SCHEMA = (
    f"struct<allTransactions:struct<totalCount:string,results:array<{RESULT_SCHEMA}>>>"
)

# Key columns that identify the source of each result in a backup, with their types.
_BACKUP_KEY_TYPES = {HOUSEHOLD: "bigint", "page_id": "bigint", "result_no": "int"}


def _with_results(
    parsed_df: DataFrame, results_col: str, **extra_cols: Column
) -> DataFrame:
    body = F.when(F.isnull(results_col), F.col("body"))
    return parsed_df.withColumns(
        {"results": F.col(results_col), **extra_cols, "body": body}
    ).drop("_page")


def parse_pages(pages_df: DataFrame, pull_kind: str | None = None) -> DataFrame:
    """Add each page's ``results`` and ``total_count``, optionally filtering by ``pull_kind``.

    ``results`` is null for unreadable pages, and only those pages retain their ``body``. Numbers are preserved as
    strings, and a type mismatch nulls only the affected field.
    """
    if pull_kind:
        pages_df = pages_df.filter(F.col("pull_kind") == pull_kind)
    results_col = "_page.allTransactions.results"
    raw_count = F.col("_page.allTransactions.totalCount")
    parsed_count = F.coalesce(
        raw_count.try_cast("bigint"), raw_count.try_cast("double").try_cast("bigint")
    )
    count = F.when(F.isnotnull(results_col), parsed_count)
    return _with_results(
        with_parsed_json(pages_df, "_page", "body", _PAGE_SCHEMA, lenient=True),
        results_col,
        total_count=count,
    )


def parse_raw_pages(pages_df: DataFrame) -> DataFrame:
    """Like :func:`parse_pages`, but keep each of the ``results`` as a JSON string with all fields and full precision."""
    parsed_df = with_parsed_json(
        pages_df,
        "_page",
        add_type_markers("body"),
        "struct<sallTransactions:struct<sresults:array<string>>>",
    )
    marked_df = _with_results(parsed_df, "_page.sallTransactions.sresults")
    return marked_df.withColumn(
        "results", F.transform("results", lambda result: strip_type_markers(result))
    )


def to_backup_lines(results_df: DataFrame) -> DataFrame:
    """Serialize each exploded result of :func:`parse_raw_pages` as a JSON line with its source keys and ``result``."""
    key_prefix = F.rtrim(F.to_json(F.struct(*_BACKUP_KEY_TYPES)), F.lit("}"))
    return results_df.select(
        F.concat(key_prefix, F.lit(',"result":'), "result", F.lit("}"))
    )


def extract_backup_leaves(lines_df: DataFrame) -> DataFrame:
    """Flatten backup lines to one row per leaf of each result, with its path and typed value."""
    schema = ", ".join(f"s{name} string" for name in (*_BACKUP_KEY_TYPES, "result"))
    key_exprs = [
        f"cast(substr(s{name}, 2) as {data_type}) as {name}"
        for name, data_type in _BACKUP_KEY_TYPES.items()
    ]
    records_df = lines_df.select(
        F.inline(F.array(F.from_json(add_type_markers("value"), schema)))
    )
    return leaves(
        records_df.selectExpr(*key_exprs, "sresult"), list(_BACKUP_KEY_TYPES), "sresult"
    )


def readable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed pages that have a results array, even an empty one."""
    return parsed_df.filter("results is not null")


def unreadable_reason() -> Column:
    """Return an expression for the reason a page's ``body`` is unreadable."""
    return F.expr(
        "case when coalesce(body, '') = '' then 'empty body' "
        "when try_parse_json('[' || body || ']') is null then 'not valid JSON' else 'no results array' end"
    )


def unreadable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the pages to quarantine, with their original columns and a ``reason``."""
    return (
        parsed_df.filter("results is null")
        .drop("results", "total_count")
        .withColumn("reason", unreadable_reason())
    )


def explode_results(parsed_df: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode pages to one row per ``result``, with the page's columns and the 1-based position as ``result_no``.

    With ``keep_empty``, a page without results produces one row with a null ``result_no``.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded_df = parsed_df.select("*", explode("results").alias("result_no", "result"))
    return exploded_df.withColumn("result_no", F.expr("result_no + 1")).drop(
        "results", "total_count"
    )


def flatten_results(results_df: DataFrame) -> DataFrame:
    """Extract the eleven ledger fields from each nested ``result`` as string columns."""
    return results_df.withColumns(
        {
            "txn_id": F.expr("result.id"),
            "account": F.expr("result.account.displayName"),
            "txn_date": F.expr("result.date"),
            "merchant": F.coalesce(
                empty_as_null("result.merchant.name"), "result.merchantName"
            ),
            "raw_name": F.coalesce(
                empty_as_null("result.plaidName"), "result.originalName"
            ),
            "amount": F.expr("result.amount"),
            "category": F.expr("result.category.name"),
            "tags": empty_as_null(
                F.array_join(F.array_remove("result.tags.name", ""), ",")
            ),
            "notes": F.expr("result.notes"),
            "hidden": F.expr("result.hideFromReports"),
            "needs_review": F.expr("result.needsReview"),
        }
    )


def pages_to_ledger_rows(parsed_df: DataFrame) -> DataFrame:
    """Convert every result of the parsed pages to a ledger row, without deduplicating."""
    return flatten_results(explode_results(parsed_df)).drop("result", "body")


def to_nested_results(results_df: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Select ``leading_cols`` and each result's nested fields, parsing the amount and flags into typed values."""
    flags = {name: parse_flag(name) for name in ("hideFromReports", "needsReview")}
    return results_df.select(*leading_cols, "result.*").withColumns(
        {"amount": parse_amount("amount"), **flags}
    )
