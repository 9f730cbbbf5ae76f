"""Streaming queries over the response pages returned by the finance service."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import SetupError
from tallyhouse.functions.cells import is_true
from tallyhouse.functions.numbers import money_sum
from tallyhouse.jobs.exports import PAGE_QUARANTINE
from tallyhouse.jobs.outputs import Outputs
from tallyhouse.operators import merges
from tallyhouse.operators.cleaning import unreviewed, with_types
from tallyhouse.operators.dimensions import attach_group
from tallyhouse.operators.keyed import (
    first_per_key,
    filter_rows_with_id,
    last_per_key,
    look_up,
)
from tallyhouse.operators.ordered import append_numbered
from tallyhouse.operators.reports.totals import GROUP_YEAR_KEY
from tallyhouse.operators.review import with_first_term
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.sizing import share
from tallyhouse.schema import LEDGER_FIELDS, DETAIL_FIELDS, HOUSEHOLD, TRANSACTION_KEYS
from tallyhouse.sources import pages
from tallyhouse.sources.books import CATEGORIES, LEDGER, PAGES, QUEUE, Books
from tallyhouse.sources.pages import ARRIVAL_ORDER
from tallyhouse.sources.terms import Terms
from tallyhouse.streaming import ledger_state
from tallyhouse.streaming.runner import (
    StreamOptions,
    has_stream_started,
    get_high_water_mark,
    read_landing_stream,
    start,
    start_batches,
)

EXPORT = "streamed_export"
QUEUE_RUNS = "queue_runs"
REFRESH_COUNTS = "refresh_counts"
COUNTED_TRANSACTIONS = "counted_transactions"
GROUP_TOTALS = "group_totals"
STAGED_REVIEW_BATCH = "streamed_review_batch"


def start_export(
    books: Books, *, landing: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Append the results of full pulls to a ledger and a queue as they land, and quarantine unreadable pages.

    All three outputs are partitions of one file sink, so each page is parsed once and each batch commits atomically.

    landing: the directory whose export_pages subdirectory receives the pages
    """
    parsed_df = pages.parse_pages(
        read_landing_stream(books, landing, PAGES, options), pages.FULL
    )
    validated_df = parsed_df.withColumn(
        "reason", F.when(F.isnull("results"), pages.unreadable_reason())
    )
    results_df = pages.flatten_results(
        pages.explode_results(validated_df, keep_empty=True)
    )
    sink_conditions = {
        "quarantine": F.isnotnull("reason"),
        "ledger": F.isnotnull("result_no"),
        "queue": is_true("needs_review"),
    }
    sink = F.explode(
        F.array(
            *[F.when(condition, name) for name, condition in sink_conditions.items()]
        )
    ).alias("sink")
    routed_df = results_df.select(
        sink, HOUSEHOLD, *ARRIVAL_ORDER, *LEDGER_FIELDS, "reason", "body"
    ).filter("sink is not null")
    writer = routed_df.writeStream.partitionBy("sink").option(
        "path", f"{books.home}/{EXPORT}"
    )
    return start(books, "export", writer, options)


def read_export(books: Books) -> DataFrame:
    """Read all rows committed by :func:`start_export`, including the ``sink`` partition column."""
    string_fields_ddl = ", ".join(
        f"{name} string" for name in (*LEDGER_FIELDS, "reason", "body", "sink")
    )
    schema = f"{HOUSEHOLD} bigint, page_id bigint, result_no int, {string_fields_ddl}"
    return books.spark.read.schema(schema).parquet(f"{books.home}/{EXPORT}")


def _with_arrival_columns(df: DataFrame) -> DataFrame:
    """Add null ``page_id`` and ``result_no`` lineage columns if the table does not have them yet."""
    if "page_id" in df.columns:
        return df
    return df.selectExpr("*", "bigint(null) as page_id", "int(null) as result_no")


def _rewrite_queues(out: Outputs, parsed: DataFrame) -> None:
    """Rewrite the queue of each household whose latest pull starts or continues in this micro-batch."""
    books = out.books
    runs_df = merges.get_latest_runs(parsed).withColumn("continued", F.lit(False))
    if (
        previous_runs_df := books.stored(QUEUE_RUNS).read(before=out.label)
    ) is not None:
        latest_runs_df = previous_runs_df.groupBy(HOUSEHOLD).agg(
            F.max("run_id").alias("held")
        )
        runs_df = runs_df.join(latest_runs_df, HOUSEHOLD, "left").filter(
            "held is null or run_id >= held"
        )
        runs_df = runs_df.selectExpr(
            HOUSEHOLD, "run_id", "run_id <=> held as continued"
        )
    runs_df = share(runs_df)
    queue_df = _with_arrival_columns(books.queue(optional=True, before=out.label))
    retained_df = look_up(
        queue_df, runs_df.filter("continued"), [HOUSEHOLD], "left_semi"
    )
    combined_df = retained_df.unionByName(
        merges.get_rows_for_runs(parsed, runs_df).drop("run_id"),
        allowMissingColumns=True,
    )
    # An unnumbered marker row ensures that a household's queue is replaced even if its latest pull is empty.
    new_queue_df = append_numbered(
        get_high_water_mark(out, QUEUE),
        combined_df,
        "queue_no",
        [*ARRIVAL_ORDER, "queue_no"],
    )
    out.patch(
        QUEUE,
        new_queue_df.unionByName(runs_df.select(HOUSEHOLD), allowMissingColumns=True),
    )
    out.patch(QUEUE_RUNS, runs_df.drop("continued"))


def refresh_batch(
    out: Outputs, parsed: DataFrame, held: DataFrame | None = None
) -> None:
    """Upsert one micro-batch of parsed pages, writing only the changed ledger rows and the pulled queues.

    The ledger scan is skipped if ``held`` provides the existing ledger rows for the batch's transactions.
    """
    out.patch(PAGE_QUARANTINE, pages.unreadable_pages(parsed))
    _rewrite_queues(out, parsed)
    ledger_df = _with_arrival_columns(
        out.books.ledger(["txn_id"], optional=True, before=out.label)
        if held is None
        else held
    )
    changes_df = materialize(
        merges.compute_upsert_changes(
            ledger_df, merges.get_latest_pulled_records(parsed)
        )
    )
    out.patch(
        LEDGER,
        merges.number_appended_rows(get_high_water_mark(out, LEDGER), changes_df).drop(
            "action"
        ),
    )
    count_exprs = [
        F.expr(f"count_if(action = '{action}') as {action}")
        for action in ("updated", "appended")
    ]
    out.patch(
        REFRESH_COUNTS, changes_df.agg(F.lit(out.label).alias("batch"), *count_exprs)
    )


def _refresh_from_state(out: Outputs, batch: DataFrame) -> None:
    # A micro-batch may contain only state updates and no pages.
    if not (parsed_df := ledger_state.drop_state_lookups(batch)).isEmpty():
        refresh_batch(out, parsed_df, ledger_state.get_ledger_from_state(out, batch))


def start_refresh(
    books: Books,
    *,
    landing: str,
    keyed_state: bool = False,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Keep the stored ledger and queue up to date from unreviewed pages, and record each micro-batch's counts.

    Ledger rows track their source page, so the latest result in arrival order wins regardless of which batch it is in.

    landing: the directory whose export_pages subdirectory receives the pages
    keyed_state: keep every transaction in the state store to avoid ledger scans in wide batches; fixed at first start
    """
    parsed_df = pages.parse_pages(
        read_landing_stream(books, landing, PAGES, options), pages.UNREVIEWED
    )
    start_query = partial(
        start_batches, books, "refresh", options=options, changes=(LEDGER, QUEUE)
    )
    if has_stream_started(books, "refresh") and keyed_state != bool(
        books.stored(ledger_state.LEDGER_KEYS).current()
    ):
        raise SetupError(
            f"the refresh stream in {books.home} was first started with keyed_state={not keyed_state}"
        )
    if not keyed_state:
        return start_query(parsed_df, refresh_batch)
    with_lookups_df = ledger_state.with_state_lookups(
        books, parsed_df, filter_rows_with_id(pages.pages_to_ledger_rows(parsed_df))
    )
    feed_state = partial(ledger_state.feed_state, books)
    return start_query(
        with_lookups_df,
        _refresh_from_state,
        output_mode="update",
        between_batches=feed_state,
        large_state=True,
    )


def _filter_newer_entries(
    incoming_df: DataFrame, counted_df: DataFrame | None
) -> DataFrame:
    """Keep incoming entries that are newer than their transaction's last counted entry, added as ``previous``."""
    if counted_df is None:
        return incoming_df.withColumn("previous", F.expr("if(false, entry, null)"))
    incoming_df = share(incoming_df)
    affected_df = look_up(counted_df, incoming_df, TRANSACTION_KEYS, "left_semi")
    previous_df = affected_df.groupBy(*TRANSACTION_KEYS).agg(
        F.max("entry").alias("previous")
    )
    return incoming_df.join(previous_df, list(TRANSACTION_KEYS), "left").filter(
        "previous is null or entry > previous"
    )


def group_net_batch(out: Outputs, sightings: DataFrame) -> None:
    """Update the totals from one micro-batch, adding each newer transaction version and retracting the previous one."""
    books = out.books
    latest_df = with_types(
        last_per_key(sightings, TRANSACTION_KEYS, *ARRIVAL_ORDER),
        ("txn_date", "amount"),
    )
    # The arrival columns come first in the struct, so entries compare by arrival order.
    entry = F.expr(
        "struct(page_id, result_no, year(txn_date) as txn_year, group_name, amount) as entry"
    )
    incoming_df = attach_group(latest_df, books.read(CATEGORIES)).select(
        *TRANSACTION_KEYS, entry
    )
    newer_df = materialize(
        _filter_newer_entries(
            incoming_df, books.stored(COUNTED_TRANSACTIONS).read(before=out.label)
        )
    )
    out.patch(COUNTED_TRANSACTIONS, newer_df.drop("previous"))
    deltas_df = (
        newer_df.selectExpr(
            HOUSEHOLD, "stack(2, 1L, entry, -1L, previous) as (txn_count, entry)"
        )
        .filter("entry.txn_year is not null and entry.amount is not null")
        .selectExpr(
            HOUSEHOLD,
            "entry.txn_year",
            "entry.group_name",
            "txn_count",
            "txn_count * entry.amount as net_amount",
        )
    )
    if (
        totals_df := books.stored(GROUP_TOTALS, keys=GROUP_YEAR_KEY).read(
            before=out.label
        )
    ) is not None:
        deltas_df = deltas_df.unionByName(
            look_up(
                totals_df,
                deltas_df.select(*GROUP_YEAR_KEY).distinct(),
                GROUP_YEAR_KEY,
                "left_semi",
            )
        )
    agg_exprs = [
        F.sum("txn_count").alias("txn_count"),
        money_sum("net_amount").alias("net_amount"),
    ]
    out.patch(GROUP_TOTALS, deltas_df.groupBy(*GROUP_YEAR_KEY).agg(*agg_exprs))


def start_group_net(
    books: Books, *, landing: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain yearly group totals as transactions are pulled and corrected, writing only the affected totals.

    landing: the directory whose export_pages subdirectory receives the pages
    """
    rows_df = filter_rows_with_id(
        pages.pages_to_ledger_rows(
            pages.parse_pages(read_landing_stream(books, landing, PAGES, options))
        )
    )
    transactions_df = rows_df.select(
        *TRANSACTION_KEYS, *ARRIVAL_ORDER, "txn_date", "amount", "category"
    )
    table_keys = {GROUP_TOTALS: GROUP_YEAR_KEY, COUNTED_TRANSACTIONS: TRANSACTION_KEYS}
    return start_batches(
        books, "group_net", transactions_df, group_net_batch, options, keys=table_keys
    )


def read_group_net(books: Books) -> DataFrame:
    """Read the current totals of :func:`start_group_net`, excluding groups left empty by corrections."""
    return (
        books.stored(GROUP_TOTALS, keys=GROUP_YEAR_KEY).read().filter("txn_count > 0")
    )


def staging_batch(out: Outputs, sightings: DataFrame, terms: Terms) -> None:
    """Append the first occurrence of each matching transaction that was not staged by an earlier micro-batch."""
    matches_df = with_first_term(sightings, "merchant", terms).select(
        *TRANSACTION_KEYS, *ARRIVAL_ORDER, "term", *DETAIL_FIELDS
    )
    first_matches_df = first_per_key(
        with_types(matches_df, DETAIL_FIELDS), TRANSACTION_KEYS, *ARRIVAL_ORDER
    )
    if (
        staged_df := out.books.stored(STAGED_REVIEW_BATCH).read(before=out.label)
    ) is not None:
        first_matches_df = look_up(
            first_matches_df, staged_df, TRANSACTION_KEYS, "left_anti"
        )
    out.patch(STAGED_REVIEW_BATCH, first_matches_df)


def start_staging(
    books: Books, *, landing: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Stage each newly pulled unreviewed transaction that matches a merchant term exactly once, with its first match.

    The term list may be any length. Changes made to it after the stream starts are not picked up.

    landing: the directory whose export_pages subdirectory receives the pages
    """
    unreviewed_df = unreviewed(
        filter_rows_with_id(
            pages.pages_to_ledger_rows(
                pages.parse_pages(read_landing_stream(books, landing, PAGES, options))
            )
        )
    )
    process_batch = partial(staging_batch, terms=books.search_terms("merchants"))
    return start_batches(
        books,
        "staging",
        unreviewed_df.select(*TRANSACTION_KEYS, *ARRIVAL_ORDER, *DETAIL_FIELDS),
        process_batch,
        options,
    )


def read_staged(books: Books) -> DataFrame:
    """Read all transactions staged by :func:`start_staging`."""
    return books.stored(STAGED_REVIEW_BATCH).read()
