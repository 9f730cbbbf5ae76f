"""Derive merchant rename rules from a household's edits and resolve them transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import trim_to_null
from tallyhouse.operators.cleaning import filter_named_merchants
from tallyhouse.operators.edits import has_field
from tallyhouse.operators.keyed import filter_rows_with_id, last_per_key, look_up
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schema import HOUSEHOLD, TRANSACTION_KEYS

_RULE_KEY = [HOUSEHOLD, "old_name"]


def derive_rename_rules(edits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one rule per household and ``old_name``, with the ``next_name`` from the latest edit that renamed it."""
    merchant_edits = filter_named_merchants(
        filter_rows_with_id(edits).filter(has_field("merchant"))
    )
    merchant_edits = merchant_edits.selectExpr(
        *TRANSACTION_KEYS, "edit_no", "merchant as next_name"
    )
    old_names = filter_rows_with_id(ledger).select(
        *TRANSACTION_KEYS, "row_no", trim_to_null("merchant").alias("old_name")
    )
    edited_rows = look_up(
        old_names,
        merchant_edits.select(*TRANSACTION_KEYS).distinct(),
        TRANSACTION_KEYS,
        "left_semi",
    )
    renames = look_up(
        merchant_edits,
        last_per_key(edited_rows, TRANSACTION_KEYS, "row_no"),
        TRANSACTION_KEYS,
        "inner",
    )
    changes = renames.filter("old_name <> next_name").select(
        *_RULE_KEY, "edit_no", "next_name"
    )
    return last_per_key(changes, _RULE_KEY, "edit_no").drop("edit_no")


def resolve_rename_rules(rules: DataFrame) -> DataFrame:
    """Add each rule's ``final_name`` and the number of ``hops`` to it, or mark it ``looped`` if it leads to a cycle.

    Uses pointer jumping: each iteration advances a rule to the name its successor has reached, so a chain of n rules
    takes about log2(n) iterations. While any acyclic chain is unresolved, each iteration resolves at least one rule,
    so once an iteration resolves none, the remaining rules must lead to cycles.
    """
    state = materialize(
        rules.selectExpr("*", "next_name as reached", "1L as hops", "false as finished")
    )
    unresolved_count = state.count()
    while unresolved_count:
        successors = state.selectExpr(
            HOUSEHOLD,
            "old_name as reached",
            "struct(reached, hops, finished) as onward",
        )
        advanced = look_up(
            state.filter("not finished"), successors, [HOUSEHOLD, "reached"]
        ).selectExpr(
            *rules.columns,
            "coalesce(onward.reached, reached) as reached",
            "hops + coalesce(onward.hops, 0) as hops",
            "onward.finished is not false as finished",
        )
        state = materialize(state.filter("finished").union(advanced))
        previous_count = unresolved_count
        unresolved_count = state.filter("not finished").count()
        if unresolved_count == previous_count:
            break
    return state.selectExpr(
        *rules.columns,
        "if(finished, reached, null) as final_name",
        "int(if(finished, hops, null)) as hops",
        "not finished as looped",
    )


def build_rename_chains(edits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return every rename rule with its final name and the number of ledger rows that still use the old name."""
    name_counts = ledger.groupBy(
        HOUSEHOLD, trim_to_null("merchant").alias("old_name")
    ).agg(F.count("*").alias("ledger_count"))
    return resolve_rename_rules(derive_rename_rules(edits, ledger)).join(
        name_counts, _RULE_KEY
    )
