"""Jobs that export finance service responses to flat files, the ledger and the review queue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import SetupError
from tallyhouse.functions.cells import is_true
from tallyhouse.jobs.outputs import JobResult, Outputs, count_by_value
from tallyhouse.operators import dimensions, merges
from tallyhouse.operators.cleaning import unreviewed, with_types
from tallyhouse.operators.keyed import upsert_by_key, without_index
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import LEDGER_FIELDS, HOUSEHOLD, METADATA_PREFIX
from tallyhouse.sources import pages
from tallyhouse.sources.books import (
    ACCOUNT_TYPES,
    ACCOUNTS,
    CATEGORIES,
    LEDGER,
    PAGES,
    QUEUE,
    TAGS,
    Books,
)
from tallyhouse.sources.files import read_name_id_map
from tallyhouse.sources.formats import (
    ACCOUNT_HEADERS,
    CATEGORY_GROUP_HEADERS,
    with_headers,
)

PAGE_QUARANTINE = "quarantine/pages"

# Persisted with the refreshed ledger so the job can read its result back instead of recomputing the merge.
ACTION_COLUMN = f"{METADATA_PREFIX}action"

# A JSON object is a single value built by a single task, so its size must be bounded.
MAX_MAP_ENTRIES = 1_000_000


def export_transactions(books: Books, *, replace_ledger: bool = False) -> JobResult:
    """Export full-pull pages as a ledger and a review queue, each as flat CSV and nested JSON.

    replace_ledger: also overwrite the stored ledger and queue for the pulled households
    """
    parsed_pages = materialize(pages.parse_pages(books.read(PAGES), pages.FULL))
    order_cols = (HOUSEHOLD, *pages.ARRIVAL_ORDER)
    ledger = pages.flatten_results(pages.explode_results(parsed_pages))
    queue = unreviewed(ledger)
    with Outputs(books) as out:
        out.write(
            PAGE_QUARANTINE,
            pages.unreadable_pages(parsed_pages),
            unreadable_pages="count(*)",
        )
        for name, metric, df in (
            ("all", "total", ledger),
            ("unreviewed", "unreviewed", queue),
        ):
            csv_df = with_headers(df.select(*order_cols, *LEDGER_FIELDS), order_cols)
            out.write(f"{name}_transactions.csv", csv_df, "csv", **{metric: "count(*)"})
            out.write(
                f"{name}_transactions.json",
                pages.to_nested_results(df, order_cols),
                "json",
            )
        if replace_ledger:
            runs = merges.get_latest_runs(parsed_pages)
            latest = merges.get_rows_for_runs(parsed_pages, runs)
            out.write(
                LEDGER,
                merges.replace_households(
                    books.ledger(optional=True), "row_no", latest, runs
                ),
            )
            out.write(
                QUEUE,
                merges.replace_households(
                    books.queue(optional=True), "queue_no", unreviewed(latest), runs
                ),
            )
    return out.result(with_types(ledger.select(*order_cols, *LEDGER_FIELDS)))


def back_up_transactions(books: Books) -> JobResult:
    """Back up all full-pull results as nested JSON, preserving unknown fields and numeric precision.

    The result is read back from the backup, with one row per leaf value of each transaction.
    """
    raw_pages = materialize(
        pages.parse_raw_pages(
            books.read(PAGES).filter(F.col("pull_kind") == pages.FULL)
        )
    )
    results = pages.explode_results(raw_pages)
    needs_review = is_true(F.from_json("result", "needsReview string")["needsReview"])
    with Outputs(books) as out:
        out.write(PAGE_QUARANTINE, pages.unreadable_pages(raw_pages))
        out.write(
            "backup/all_transactions.json",
            pages.to_backup_lines(results),
            "text",
            total="count(*)",
        )
        unreviewed_lines = pages.to_backup_lines(results.filter(needs_review))
        out.write(
            "backup/unreviewed_transactions.json",
            unreviewed_lines,
            "text",
            unreviewed="count(*)",
        )
    return out.result(
        pages.extract_backup_leaves(
            books.spark.read.text(out.written["backup/all_transactions.json"])
        )
    )


def write_refreshed_ledger(
    out: Outputs, ledger: DataFrame, parsed_pages: DataFrame, *, as_patch: bool = False
) -> None:
    """Upsert the results of parsed pages into the stored ledger."""
    out.write(PAGE_QUARANTINE, pages.unreadable_pages(parsed_pages))
    upserts = merges.compute_upsert_changes(
        ledger, merges.get_latest_pulled_records(parsed_pages)
    )
    changes = out.keep(upserts, **count_by_value("action", ("updated", "appended")))
    ledger = without_index(ledger)
    numbered = merges.number_appended_rows(ledger, changes).withColumnRenamed(
        "action", ACTION_COLUMN
    )
    if as_patch:
        out.patch(LEDGER, numbered)
    else:
        out.write(LEDGER, upsert_by_key(ledger, numbered, ["row_no"]))


def refresh_unreviewed(books: Books, *, as_patch: bool = False) -> JobResult:
    """Upsert newly pulled unreviewed transactions into the ledger and replace the pulled households' queues.

    A missing ledger or queue is treated as empty. Ledger rows that are absent from a pull are left unchanged.

    as_patch: write only the changed ledger rows instead of a full new version
    """
    ledger = books.indexed_ledger(optional=True)
    parsed_pages = materialize(pages.parse_pages(books.read(PAGES), pages.UNREVIEWED))
    runs = merges.get_latest_runs(parsed_pages)
    queue = merges.replace_households(
        books.queue(optional=True),
        "queue_no",
        merges.get_rows_for_runs(parsed_pages, runs),
        runs,
    )
    with Outputs(books) as out:
        queue_future = out.prepare(queue)
        write_refreshed_ledger(out, ledger, parsed_pages, as_patch=as_patch)
    # Write the queue only after the ledger is committed, so it never references a row missing from the ledger.
    with out:
        queue = queue_future.result()
        out.write(QUEUE, queue, queued="count(*)")
        out.write(
            "unreviewed_transactions.csv",
            with_headers(queue, ("queue_no", HOUSEHOLD)),
            "csv",
        )
        out.write("unreviewed_transactions.json", with_types(queue), "json")
        written_df = books.spark.read.parquet(out.written[LEDGER])
    merged = with_types(
        upsert_by_key(without_index(ledger), written_df, ["row_no"])
        if as_patch
        else written_df
    )
    row_no = f"if({ACTION_COLUMN} = 'appended', null, row_no) as row_no"
    action = f"coalesce({ACTION_COLUMN}, 'kept') as action"
    return out.result(merged.selectExpr(HOUSEHOLD, row_no, action, *LEDGER_FIELDS))


def export_name_id_maps(books: Books) -> JobResult:
    """Export the category and tag name-to-ID maps, each as a single JSON object and as CSV sorted by name.

    Reports each map's size and the number of usable names it contains when read back.
    """
    output_names = {"category": "categories", "tag": "tags"}
    categories = dimensions.build_name_id_map(books.read(CATEGORIES), "category")
    entries = materialize(
        categories.union(dimensions.build_name_id_map(books.read(TAGS), "tag"))
    )
    with Outputs(books) as out:
        out.measure(
            entries,
            **{
                name: f"count_if(kind = '{kind}')"
                for kind, name in output_names.items()
            },
        )
    if max(out.figures.values()) > MAX_MAP_ENTRIES:
        raise SetupError(
            f"a name map with more than {MAX_MAP_ENTRIES} entries cannot be one JSON object"
        )
    json_map_expr = F.expr(
        "to_json(map_from_entries(sort_array(collect_list(struct(entry_name, entry_id)))))"
    )
    with out:
        for kind, name in output_names.items():
            kind_entries = entries.filter(F.col("kind") == kind).select(
                "entry_name", "entry_id"
            )
            out.write(f"{name}.json", kind_entries.agg(json_map_expr), "text")
            headers = (f"{kind.title()} Name", f"{kind.title()} ID")
            out.write(
                f"{name}.csv", kind_entries.orderBy("entry_name").toDF(*headers), "csv"
            )
    with out:
        for name in output_names.values():
            out.measure(
                read_name_id_map(books.spark, out.written[f"{name}.json"]),
                **{f"usable_{name}": "count(*)"},
            )
    return out.result(entries)


def export_category_groups(books: Books) -> JobResult:
    """Export the category-to-group mapping as CSV sorted by group and category."""
    categories = dimensions.flatten_categories(books.read(CATEGORIES))
    with Outputs(books) as out:
        csv_df = with_headers(
            categories.orderBy("pos").select(*CATEGORY_GROUP_HEADERS),
            (),
            CATEGORY_GROUP_HEADERS,
        )
        out.write("category_groups.csv", csv_df, "csv", categories="count(*)")
    return out.result(categories)


def export_account_groups(books: Books) -> JobResult:
    """Export each household's accounts with their group, type, subtype, balances and flags as CSV."""
    flattened = dimensions.flatten_accounts(
        books.read(ACCOUNTS), books.read(ACCOUNT_TYPES, optional=True)
    )
    accounts = materialize(
        flattened.select("record_no", HOUSEHOLD, "pos", *ACCOUNT_HEADERS)
    )
    with Outputs(books) as out:
        sorted_df = accounts.orderBy(HOUSEHOLD, "pos").drop("record_no", "pos")
        out.write(
            "account_groups.csv",
            with_headers(sorted_df, [HOUSEHOLD], ACCOUNT_HEADERS),
            "csv",
            accounts="count(*)",
        )
    return out.result(accounts)
