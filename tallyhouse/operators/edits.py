"""Validate manual edits, and plan and track their delivery to the service.

Each field of an edit has one of three states. A field that is not listed in ``present`` is left unchanged.
A field that is listed is either cleared or set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import (
    is_false,
    is_invalid,
    join_matching_names,
    parse_flag,
    parse_cell,
)
from tallyhouse.functions.literals import collection_literal, quoted
from tallyhouse.functions.text import (
    trim_to_null,
    empty_as_null,
    is_not_blank,
    split_tags,
)
from tallyhouse.operators.cleaning import evaluate_once
from tallyhouse.operators.dimensions import get_known_names
from tallyhouse.operators.keyed import (
    filter_rows_with_id,
    last_per_key,
    look_up,
    with_txn_key,
)
from tallyhouse.runtime.sizing import MAX_INLINE_ROWS, limit
from tallyhouse.schema import (
    EDITABLE_FIELDS,
    HOUSEHOLD,
    LEGACY_FORMAT,
    PARSED_FIELDS,
    TRANSACTION_KEYS,
    TXN_KEY,
)

# Maps each field that a change plan can set to its column in the plan.
PLAN_FIELDS = {
    "category": "category_id",
    "merchant": "merchant",
    "amount": "amount",
    "txn_date": "txn_date",
    "hidden": "hidden",
    "notes": "notes",
    "needs_review": "needs_review",
    "tags": "tag_ids",
}

# Fields that the update call of a legacy edit can set.
RAW_ID_FIELDS = ("merchant", "category_id", "notes", "hidden")

# The service cannot clear these fields, so a blank value leaves them unchanged.
NON_CLEARABLE_FIELDS = ("hidden", "notes", "needs_review")


def has_field(field: str) -> Column:
    """Return whether ``field`` is present in the edit. Never null."""
    return F.expr(f"array_contains(present, '{field}') <=> true")


def modifies_field(field: str) -> Column:
    """Return whether sending the edit would set or clear ``field``. Never null."""
    return (
        has_field(field) & is_not_blank(field)
        if field in NON_CLEARABLE_FIELDS
        else has_field(field)
    )


def exclude_legacy_edits(edits: DataFrame) -> DataFrame:
    """Filter out edits from legacy-format files, where an empty cell does not mean "clear this field"."""
    return (
        edits.filter(f"{LEGACY_FORMAT} is not true")
        if LEGACY_FORMAT in edits.columns
        else edits
    )


def _with_tag_ids(edits: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``resolved_tags``: the id of each listed tag in order, or null for an unknown tag.

    A small tag table is inlined as a map literal to avoid a shuffle. A large one is joined once per distinct
    ``tags`` value.
    """
    known_tags = get_known_names(tags, "tag")
    max_inline_rows = limit(tags, MAX_INLINE_ROWS)
    entries = known_tags.take(max_inline_rows + 1)
    if len(entries) <= max_inline_rows:
        ids = collection_literal(dict(entries), "map<string,string>")
        return evaluate_once(
            edits,
            resolved_tags=F.transform(
                split_tags("tags"), lambda tag: F.try_element_at(ids, tag)
            ),
        )
    exploded = (
        edits.select("tags")
        .distinct()
        .select("tags", F.posexplode(split_tags("tags")).alias("place", "entry_name"))
    )
    resolved = (
        look_up(exploded, known_tags, ["entry_name"])
        .groupBy("tags")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, entry_id))).entry_id as resolved_tags"
            )
        )
    )
    return look_up(edits, resolved, ["tags"]).withColumn(
        "resolved_tags", F.expr("coalesce(resolved_tags, array())")
    )


def validate_edits(
    edits: DataFrame, categories: DataFrame, tags: DataFrame
) -> DataFrame:
    """Resolve category and tag names, and record the first invalid field of each edit in ``reject_field``."""
    category_ids = get_known_names(categories, "category").toDF(
        "_category", "resolved_category"
    )
    keyed = with_txn_key(_with_tag_ids(edits, tags)).withColumn(
        "_category", trim_to_null("category")
    )
    failure_conditions = {
        "category": F.expr("_category is not null and resolved_category is null"),
        **{
            field: is_invalid(field)
            for field in ("amount", "txn_date", "hidden", "needs_review")
        },
        "tags": F.expr("size(array_compact(resolved_tags)) < size(resolved_tags)"),
    }
    failed_fields = [
        F.when(has_field(field) & failed, field)
        for field, failed in failure_conditions.items()
    ]
    first_failure = F.coalesce(F.when(F.isnull(TXN_KEY), "txn_id"), *failed_fields)
    return evaluate_once(
        look_up(keyed, category_ids, ["_category"]), reject_field=first_failure
    ).drop("_category")


def valid_edits(validated: DataFrame) -> DataFrame:
    """Return the edits that passed validation."""
    return validated.filter("reject_field is null")


def get_rejected_edits(validated: DataFrame) -> DataFrame:
    """Return the edits that failed validation in their original form, with the invalid field and its value."""
    unknown_tags = F.filter(
        split_tags("tags"), lambda _, index: F.isnull(F.get("resolved_tags", index))
    )
    when_clauses = " ".join(
        f"when '{field}' then {field}"
        for field in ("txn_id", "category", *PARSED_FIELDS)
    )
    reject_value = F.when(
        F.expr("reject_field = 'tags'"), F.get(unknown_tags, 0)
    ).otherwise(F.expr(f"case reject_field {when_clauses} end"))
    rejected = validated.filter("reject_field is not null").withColumn(
        "reject_value", reject_value
    )
    return rejected.drop(TXN_KEY, "resolved_category", "resolved_tags")


def change_plan(validated: DataFrame) -> DataFrame:
    """Return the typed values that each valid edit would set, with names resolved to ids.

    A null value for a field listed in ``set_fields`` clears that field. A rejected edit keeps its row and its
    ``reject_field``, but has no planned values.
    """
    values = {
        "category": F.col("resolved_category"),
        "merchant": trim_to_null("merchant"),
        "notes": trim_to_null("notes"),
        "tags": F.col("resolved_tags"),
        **{field: parse_cell(field) for field in PARSED_FIELDS},
    }
    is_valid = F.isnull("reject_field")
    masked = validated.withColumn("present", F.when(is_valid, F.col("present")))
    planned = masked.withColumns(
        {
            column: F.when(has_field(field), values[field])
            for field, column in PLAN_FIELDS.items()
        }
    )
    is_set = {
        field: F.isnotnull(field) if field in NON_CLEARABLE_FIELDS else has_field(field)
        for field in PLAN_FIELDS
    }
    return planned.select(
        "edit_no",
        HOUSEHOLD,
        "reject_field",
        F.when(is_valid, F.col(TXN_KEY)).alias("txn_id"),
        F.when(is_valid, join_matching_names(is_set)).alias("set_fields"),
        *PLAN_FIELDS.values(),
    )


def _with_delivered(edits: DataFrame, acks: DataFrame) -> DataFrame:
    """Add a ``delivered`` flag for the edits that the service accepted.

    Accepted edit numbers are packed into a bitmap of 64-bit words, so that even millions of them can be broadcast.
    """
    word_index = F.expr("shiftright(bigint(edit_no), 6)")
    bit_mask = F.expr("shiftleft(1L, int(bigint(edit_no) & 63))")
    accepted_bitmap = (
        acks.filter("ok")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_accepted"))
    )
    joined = look_up(edits.withColumn("_word", word_index), accepted_bitmap, ["_word"])
    is_delivered = F.coalesce(
        F.col("_accepted").bitwiseAND(bit_mask) != 0, F.lit(False)
    )
    return joined.withColumn("delivered", is_delivered).drop("_word", "_accepted")


def with_delivery_status(edits: DataFrame, acks: DataFrame) -> DataFrame:
    """Add each edit's count of distinct acks (``attempts``) and whether any of them accepted it (``delivered``).

    Only ``attempts`` requires shuffling the edits. Spark skips that for rows and queries that do not need it.
    """
    attempt_counts = acks.groupBy("edit_no").agg(
        F.count_distinct("ack_id").alias("attempts")
    )
    joined = (
        _with_delivered(edits, acks)
        .join(attempt_counts, "edit_no", "left")
        .fillna({"attempts": 0})
    )
    return joined.select(
        *[quoted(name) for name in joined.columns if name != "delivered"], "delivered"
    )


def get_delivered_edits(edits: DataFrame, acks: DataFrame) -> DataFrame:
    """Return the edits that the service accepted at least once."""
    return _with_delivered(edits, acks).filter("delivered").drop("delivered")


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each transaction. Fields from earlier edits are not merged in."""
    candidates = filter_rows_with_id(edits).select(
        *TRANSACTION_KEYS, "edit_no", "present", *EDITABLE_FIELDS
    )
    return last_per_key(candidates, TRANSACTION_KEYS, "edit_no")


def plan_pending_calls(validated: DataFrame, acks: DataFrame) -> DataFrame:
    """Plan the service calls for valid, undelivered edits: an update, then optional review and tags calls.

    An update's ``payload`` contains only the fields to change, with null for a field to clear.
    """
    pending = with_delivery_status(change_plan(valid_edits(validated)), acks).filter(
        "not delivered"
    )
    payload_entries = ", ".join(
        f"if(find_in_set('{field}', set_fields) > 0, struct('{column}', cast({column} as variant)), null)"
        for field, column in PLAN_FIELDS.items()
    )
    call_kinds = "array('update', if(needs_review is null, null, 'review'), if(tag_ids is null, null, 'tags'))"
    return pending.selectExpr(
        "*", f"posexplode(array_compact({call_kinds})) as (place, call_kind)"
    ).selectExpr(
        "edit_no",
        "call_kind",
        "place + 1 as call_no",
        HOUSEHOLD,
        "txn_id",
        "if(call_kind = 'review', not needs_review, null) as reviewed",
        "if(call_kind = 'tags', tag_ids, null) as tag_ids",
        "attempts as failed_attempts",
        f"if(call_kind = 'update', to_json(map_from_entries(array_compact(array({payload_entries})))), null) as payload",
    )


def get_reviewed_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that the legacy workflow sends: those with a transaction id that are explicitly marked reviewed."""
    return filter_rows_with_id(edits).filter(
        has_field("needs_review") & is_false("needs_review")
    )


def raw_id_plan(edits: DataFrame, *extra_columns: str) -> DataFrame:
    """Plan the service updates for legacy edits, which reference categories by id. Null leaves a field unchanged."""

    def clean_value(field: str) -> Column:
        # The tools that produced legacy files wrote missing values as "nan".
        return F.when(
            has_field(field) & (F.lower(trim_to_null(field)) != "nan"),
            trim_to_null(field),
        )

    updates = {
        "merchant": clean_value("merchant"),
        "category_id": clean_value("category_id"),
        "notes": F.when(has_field("notes"), empty_as_null("notes")),
        "hidden": F.when(has_field("hidden"), parse_flag("hidden")),
    }
    has_update = " or ".join(f"{field} is not null" for field in updates)
    planned = get_reviewed_edits(edits).withColumns(updates)
    flags = f"{has_update} as has_update", "true as reviewed"
    return planned.selectExpr(
        "edit_no", HOUSEHOLD, f"{TXN_KEY} as txn_id", *updates, *flags, *extra_columns
    )


def plan_pending_raw_id_calls(
    edits: DataFrame, acks: DataFrame, *extra_columns: str
) -> DataFrame:
    """Plan the service calls for undelivered legacy edits: an update if there is anything to set, then a review."""
    pending = with_delivery_status(raw_id_plan(edits, *extra_columns), acks).filter(
        "not delivered"
    )
    call_kinds = "posexplode(if(has_update, array('update', 'review'), array('review'))) as (place, call_kind)"
    fields = [
        f"if(call_kind = 'update', {name}, null) as {name}" for name in RAW_ID_FIELDS
    ]
    call_columns = ["edit_no", "call_kind", "place + 1 as call_no", HOUSEHOLD, "txn_id"]
    return pending.selectExpr("*", call_kinds).selectExpr(
        *call_columns, *fields, "attempts as failed_attempts", *extra_columns
    )
