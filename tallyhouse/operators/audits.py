"""Data audits: ledger quality, reconciliation against the review queue and the service, and pull completeness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import PARSERS, differs, join_matching_names, parse_flag
from tallyhouse.functions.text import trim_to_null, normalize_text, split_tags
from tallyhouse.operators.cleaning import evaluate_once, with_types
from tallyhouse.operators.dimensions import get_known_names
from tallyhouse.operators.keyed import filter_rows_with_id, last_per_key, look_up
from tallyhouse.operators.merges import get_latest_pulled_records
from tallyhouse.operators.ordered import with_lag_lead
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.sizing import share
from tallyhouse.schema import (
    LEDGER_FIELDS,
    DETAIL_FIELDS,
    HOUSEHOLD,
    TRANSACTION_KEYS,
    TXN_KEY,
)
from tallyhouse.sources.pages import (
    ARRIVAL_ORDER,
    FULL,
    PAGE_SIZES,
    UNREVIEWED,
    pages_to_ledger_rows,
    readable_pages,
)


def profile_data_quality(ledger: DataFrame) -> DataFrame:
    """Profile each ledger field: counts of blank, padded, invalid and distinct values, and the maximum length.

    Rows are pre-aggregated by value, so each distinct date or amount is parsed only once.
    """
    unpivoted = (
        ledger.select(*LEDGER_FIELDS)
        .unpivot([], list(LEDGER_FIELDS), "column_name", "text")
        .withColumn("value", trim_to_null("text"))
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.expr("count(*) as rows"),
        F.expr("count_if(text <> value) as padded"),
        F.expr("max(length(text)) as longest"),
    )
    # Placeholder rows add nothing to the counts but ensure every column is reported, even for an empty ledger.
    placeholders = ledger.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(LEDGER_FIELDS))).alias("column_name")
    )
    is_unparseable = F.coalesce(
        *[
            F.when(F.expr(f"column_name = '{field}'"), F.isnull(parse("value")))
            for field, parse in PARSERS.items()
        ]
    )
    return (
        value_counts.withColumn("unreadable", is_unparseable)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("sum(rows) as row_count"),
            F.expr("sum(rows) filter (where value is null) as blank_count"),
            F.expr("sum(padded) as padded_count"),
            F.expr(
                "sum(rows) filter (where unreadable and value is not null) as invalid_count"
            ),
            F.expr("count(value) as distinct_count"),
            F.expr("max(longest) as max_length"),
        )
        .fillna(0)
    )


def find_queue_drift(ledger: DataFrame, queue: DataFrame) -> DataFrame:
    """Return transactions that are inconsistent between the ledger and the separately maintained review queue."""
    review_status = (
        filter_rows_with_id(ledger)
        .groupBy(*TRANSACTION_KEYS)
        .agg(
            F.max("row_no").alias("row_no"),
            F.max_by(parse_flag("needs_review"), "row_no").alias("open"),
        )
    )
    queue_counts = (
        filter_rows_with_id(queue)
        .groupBy(*TRANSACTION_KEYS)
        .agg(F.count("*").alias("queue_rows"))
    )
    problem_sql = """case when row_no is null then 'not_in_ledger'
                      when open and queue_rows is null then 'not_queued'
                      when not open and queue_rows is not null then 'already_reviewed' end"""
    compared = review_status.join(
        queue_counts, list(TRANSACTION_KEYS), "full"
    ).selectExpr(
        HOUSEHOLD,
        f"{TXN_KEY} as txn_id",
        f"{problem_sql} as problem",
        "row_no",
        "coalesce(queue_rows, 0) as queue_rows",
    )
    return compared.filter("problem is not null")


def diff_ledger_against_export(ledger: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Diff the ledger against a full pull for the pulled households, ignoring formatting-only differences."""
    pages = share(readable_pages(parsed_pages))
    households = pages.select(HOUSEHOLD).distinct()
    keyed = filter_rows_with_id(ledger).select(
        *TRANSACTION_KEYS, "row_no", *DETAIL_FIELDS
    )
    in_scope = look_up(keyed, households, [HOUSEHOLD], "left_semi")
    local = last_per_key(in_scope, TRANSACTION_KEYS, "row_no")
    remote = get_latest_pulled_records(pages).select(
        *TRANSACTION_KEYS, "page_id", F.struct(*DETAIL_FIELDS).alias("remote")
    )
    changed_fields = join_matching_names(
        {field: differs(field, field, f"remote.{field}") for field in DETAIL_FIELDS}
    )
    compared = evaluate_once(
        local.join(remote, list(TRANSACTION_KEYS), "full"),
        status=F.expr(
            "if(page_id is null, 'only_local', if(row_no is null, 'only_remote', 'changed'))"
        ),
        changed_fields=F.when(
            F.expr("page_id is null or row_no is null"), ""
        ).otherwise(changed_fields),
    )
    return compared.filter("status <> 'changed' or changed_fields <> ''").selectExpr(
        HOUSEHOLD,
        f"{TXN_KEY} as txn_id",
        "status",
        "row_no",
        "page_id",
        "changed_fields",
    )


def check_pull_completeness(parsed_pages: DataFrame) -> DataFrame:
    """Summarize each pull: pages and results received, missing page count, and the offset to resume from.

    Expected offsets are never enumerated, because a corrupt total could make the range arbitrarily large. The first
    gap is either at offset 0 or directly after a received page, so only those offsets are checked.
    """
    pull_keys = [HOUSEHOLD, "run_id", "pull_kind"]
    page_size_sql = (
        f"if(pull_kind = '{FULL}', {PAGE_SIZES[FULL]}, {PAGE_SIZES[UNREVIEWED]})"
    )
    pages = materialize(
        parsed_pages.selectExpr(
            *pull_keys, "page_offset", "total_count", "results.id as ids"
        )
    )
    pull_stats = pages.groupBy(*pull_keys).agg(
        F.expr("count(*) as page_count"),
        F.expr("count_if(ids is null) as unreadable_count"),
        F.expr("coalesce(sum(array_size(ids)), 0) as result_count"),
        F.expr("max(total_count) as expected_count"),
        F.expr(
            f"(greatest(max(total_count), 1) - 1) div {page_size_sql} + 1 as needed"
        ),
    )
    ids = pages.select(*pull_keys, F.explode("ids").alias("id"))
    distinct_counts = ids.groupBy(*pull_keys).agg(
        F.count_distinct(trim_to_null("id")).alias("distinct_ids")
    )
    is_valid_page_sql = (
        f"ids is not null and page_offset >= 0 and page_offset % {page_size_sql} = 0"
    )
    candidate_slots = (
        pages.selectExpr(
            *pull_keys,
            f"if({is_valid_page_sql}, page_offset div {page_size_sql}, null) as own",
        )
        .selectExpr(
            *pull_keys,
            "stack(3, 0L, false, own, true, own + 1, false) as (slot, filled)",
        )
        .groupBy(*pull_keys, "slot")
        .agg(F.bool_or("filled").alias("filled"))
    )
    gaps = (
        look_up(
            candidate_slots, pull_stats.select(*pull_keys, "needed"), pull_keys, "inner"
        )
        .filter("slot < needed")
        .groupBy(*pull_keys)
        .agg(
            F.expr("max(needed) - count_if(filled) as missing_pages"),
            F.expr("min(if(filled, null, slot)) as gap"),
        )
    )
    return (
        pull_stats.join(distinct_counts, pull_keys, "left")
        .join(gaps, pull_keys)
        .selectExpr(
            *pull_keys,
            "page_count",
            "unreadable_count",
            "result_count",
            "coalesce(distinct_ids, 0) as distinct_ids",
            "expected_count",
            "missing_pages",
            f"gap * {page_size_sql} as resume_offset",
        )
    )


def build_version_history(parsed_pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of identical snapshots of a transaction, in fetch order."""
    snapshots = with_types(
        filter_rows_with_id(pages_to_ledger_rows(parsed_pages)), DETAIL_FIELDS
    ).select(
        *TRANSACTION_KEYS,
        "fetched_at",
        *ARRIVAL_ORDER,
        F.struct(*DETAIL_FIELDS).alias("cells"),
    )
    with_previous = with_lag_lead(
        snapshots,
        TRANSACTION_KEYS,
        ["fetched_at", *ARRIVAL_ORDER],
        {"previous": ("cells", -1)},
        position="start",
        size="seen",
    )
    version_starts = with_previous.filter("not (cells <=> previous)").drop("previous")
    lead_columns = {"valid_to": ("fetched_at", 1), "next_start": ("start", 1)}
    return with_lag_lead(
        version_starts, TRANSACTION_KEYS, ["start"], lead_columns, position="version_no"
    ).selectExpr(
        HOUSEHOLD,
        "int(version_no) as version_no",
        "fetched_at as valid_from",
        "valid_to",
        "coalesce(next_start, seen + 1) - start as sightings",
        f"{TXN_KEY} as txn_id",
        "cells.*",
    )


def find_unknown_names(
    ledger: DataFrame, categories: DataFrame, tags: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return category, tag and account names missing from the lookup tables.

    A known name is suggested when it has the same normalized text.
    """
    names = F.concat(
        F.array(trim_to_null("category"), trim_to_null("account")),
        F.array_distinct(split_tags("tags")),
    )
    used_names = (
        ledger.select(
            HOUSEHOLD, "row_no", F.posexplode(names).alias("place", "used_name")
        )
        .filter("used_name is not null")
        .groupBy(
            HOUSEHOLD,
            F.expr("decode(place, 0, 'category', 1, 'account', 'tag') as kind"),
            "used_name",
        )
        .agg(F.count("*").alias("row_count"), F.min("row_no").alias("first_row_no"))
        .withColumns(
            {
                "owner": F.expr(f"if(kind = 'account', {HOUSEHOLD}, 0)"),
                "likeness": normalize_text("used_name"),
            }
        )
    )
    known_names = accounts.select(
        F.lit("account"), HOUSEHOLD, trim_to_null("display_name")
    )
    for kind, records in (("category", categories), ("tag", tags)):
        known_names = known_names.union(
            get_known_names(records, kind).select(F.lit(kind), F.lit(0), "entry_name")
        )
    known_names = known_names.toDF("kind", "owner", "used_name").distinct()
    suggestions = known_names.groupBy(
        "kind", "owner", normalize_text("used_name").alias("likeness")
    ).agg(F.min("used_name").alias("suggestion"))
    unknown_names = look_up(
        used_names, known_names, ["kind", "owner", "used_name"], "left_anti"
    )
    return look_up(unknown_names, suggestions, ["kind", "owner", "likeness"]).drop(
        "owner", "likeness"
    )
