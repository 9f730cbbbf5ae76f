"""Category, tag and account dimensions: flatten the service's records and join them to ledger rows.

These joins use no broadcast hints. Spark chooses a broadcast or shuffle join based on the size of each side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import SetupError
from tallyhouse.functions.literals import null
from tallyhouse.functions.matching import matches_any
from tallyhouse.functions.text import (
    trim_to_null,
    empty_as_null,
    label,
    null_as_empty,
    title_case,
    trim_whitespace,
)
from tallyhouse.functions.user_columns import get_optional_cell
from tallyhouse.operators.keyed import first_per_key, last_per_key, look_up
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.schema import HOUSEHOLD, UNMAPPED_ACCOUNT, UNMAPPED_GROUP

MAX_GROUPS = 10_000


def _entries(records: DataFrame, kind: str) -> DataFrame:
    return records.selectExpr(
        f"{kind}_no as entry_no", f"{kind}_name as entry_name", f"{kind}_id as entry_id"
    )


def build_name_id_map(records: DataFrame, kind: str) -> DataFrame:
    """Map each exact ``category`` or ``tag`` name to the id of its last record, with rows numbered in name order."""
    named = _entries(records, kind).filter("entry_name is not null")
    entries = last_per_key(named, ["entry_name"], "entry_no").withColumn(
        "kind", F.lit(kind)
    )
    return with_row_number(entries, ["kind"], ["entry_name"]).select(
        "kind", "entry_name", "entry_id", "pos"
    )


def get_known_names(records: DataFrame, kind: str) -> DataFrame:
    """Return the trimmed ``category`` or ``tag`` names that edits may use, with the id each resolves to."""
    trimmed = _entries(records, kind).withColumns(
        {name: trim_to_null(name) for name in ("entry_name", "entry_id")}
    )
    return last_per_key(trimmed.dropna(), ["entry_name"], "entry_no").drop("entry_no")


def flatten_categories(categories: DataFrame) -> DataFrame:
    """Flatten category records with their group, numbering rows case-insensitively by group and category name."""
    flattened = categories.select(
        "category_no",
        null_as_empty("category_name").alias("category_name"),
        null_as_empty("category_id").alias("category_id"),
        null_as_empty("category_group.name").alias("group_name"),
        null_as_empty("category_group.id").alias("group_id"),
    )
    sort_keys = [F.lower("group_name"), F.lower("category_name"), "category_no"]
    return with_row_number(flattened, [], sort_keys).select(*flattened.columns, "pos")


def get_category_group_mapping(categories: DataFrame) -> DataFrame:
    """Return the trimmed category and group name of each record that has both. A category may map to several groups."""
    return categories.select(
        "category_no",
        trim_to_null("category_name").alias("_category"),
        trim_to_null("category_group.name").alias("group_name"),
    ).dropna()


def category_groups(categories: DataFrame) -> DataFrame:
    """Deduplicate the category-to-group mapping, keeping the last record for each category."""
    return last_per_key(
        get_category_group_mapping(categories), ["_category"], "category_no"
    ).drop("category_no")


def _join_on_category(rows: DataFrame, group_mapping: DataFrame, how: str) -> DataFrame:
    keyed = rows.drop("group_name").withColumn("_category", trim_whitespace("category"))
    return look_up(keyed, group_mapping, ["_category"], how).drop("_category")


def attach_group(
    rows: DataFrame, categories: DataFrame, default: str | None = UNMAPPED_GROUP
) -> DataFrame:
    """Add ``group_name`` to each row, using ``default`` for unmapped categories."""
    joined = _join_on_category(rows, category_groups(categories), "left")
    return (
        joined
        if default is None
        else joined.withColumn("group_name", F.coalesce("group_name", F.lit(default)))
    )


def only_grouped(
    rows: DataFrame, categories: DataFrame, where: Column | None = None
) -> DataFrame:
    """Add ``group_name`` and drop unmatched rows. The ``where`` filter on the group is evaluated once per category."""
    groups = category_groups(categories)
    return _join_on_category(
        rows, groups if where is None else groups.filter(where), "inner"
    )


def in_groups(
    rows: DataFrame, categories: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Emit each row once for every group in ``groups`` that its category maps to, not just the last one."""
    group_mapping = (
        get_category_group_mapping(categories)
        .filter(F.col("group_name").isin(list(groups)))
        .drop("category_no")
        .distinct()
    )
    return _join_on_category(rows, group_mapping, "inner")


def collect_group_names(rows: DataFrame) -> list[str]:
    """Collect the sorted, distinct ``group_name`` values for use as report columns.

    Raises ``SetupError`` if there are more than ``MAX_GROUPS``.
    """
    group_rows = rows.select("group_name").distinct().take(MAX_GROUPS + 1)
    if len(group_rows) > MAX_GROUPS:
        raise SetupError(f"there are more than {MAX_GROUPS} category groups")
    return sorted(row.group_name for row in group_rows)


def select_groups(
    categories: DataFrame, include: Sequence[str], exclude: Sequence[str] = ()
) -> list[str]:
    """Return the distinct group names that contain an ``include`` term and no ``exclude`` term, ignoring case.

    An include term prefixed with ``-`` or ``!`` is treated as an exclude term.
    """
    negated_terms = [
        term.strip()
        for term in (*include, *exclude)
        if term.strip().startswith(("-", "!"))
    ]
    include_terms = [term for term in include if term.strip() not in negated_terms]
    exclude_terms = [term for term in exclude if term.strip() not in negated_terms] + [
        term[1:] for term in negated_terms
    ]
    group_names = categories.select(
        trim_to_null("category_group.name").alias("group_name")
    )
    return collect_group_names(
        group_names.filter(
            matches_any("group_name", include_terms)
            & ~matches_any("group_name", exclude_terms)
        )
    )


def flatten_accounts(accounts: DataFrame, type_options: DataFrame) -> DataFrame:
    """Flatten account records and number them within each household by group, type, institution and name.

    A missing type display name or group falls back to the last type option with the same type key.
    """
    options = type_options.select(
        "option_no",
        trim_to_null("account_type.name").alias("type_key"),
        F.col("account_type.display").alias("_caption"),
        F.col("account_type.group_key").alias("_group_key"),
    )
    latest_options = last_per_key(
        options.filter("type_key is not null"), ["type_key"], "option_no"
    )
    keyed = accounts.withColumn(
        "type_key", null_as_empty(trim_whitespace("account_type.name"))
    )
    group_key = null_as_empty(
        trim_whitespace(
            F.coalesce(empty_as_null("account_type.group_key"), "_group_key")
        )
    )
    flattened = look_up(keyed, latest_options, ["type_key"]).withColumns(
        {
            "account": null_as_empty("display_name"),
            "account_group": title_case(F.translate(group_key, "_", " ")),
            "group_key": group_key,
            "account_type": null_as_empty(
                F.coalesce(
                    trim_to_null("account_type.display"), trim_whitespace("_caption")
                )
            ),
            "account_subtype": null_as_empty("subtype.display"),
            "subtype_key": null_as_empty("subtype.name"),
            "institution": null_as_empty("institution.name"),
        }
    )
    sort_keys = [
        *map(F.lower, ("account_group", "account_type", "institution", "account")),
        "record_no",
    ]
    columns_to_drop = ("display_name", "subtype", "option_no", "_caption", "_group_key")
    return with_row_number(flattened.drop(*columns_to_drop), [HOUSEHOLD], sort_keys)


def attach_account_subtype(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``account_subtype`` from the household's first account that matches the row's account id or name.

    Rows that have an account id column are joined on the id, even if it is blank. Other rows are joined on the name.
    """
    row_account_id = (
        get_optional_cell(rows, "account_id")
        if "account_id" in accounts.columns
        else null("string")
    )
    match_columns = {False: "display_name"} | (
        {True: "account_id"} if "account_id" in accounts.columns else {}
    )
    key_structs = [
        F.struct(F.lit(by_id).alias("_by_id"), label(name).alias("_account"))
        for by_id, name in match_columns.items()
    ]
    subtype = label("subtype.display").alias("account_subtype")
    join_keys = [HOUSEHOLD, "_by_id", "_account"]
    keyed_accounts = accounts.select(
        HOUSEHOLD, "record_no", F.inline(F.array(*key_structs)), subtype
    )
    row_keys = {
        "_by_id": F.isnotnull(row_account_id),
        "_account": label(F.coalesce(row_account_id, "account")),
    }
    subtypes = first_per_key(keyed_accounts, join_keys, "record_no").drop("record_no")
    joined = look_up(
        rows.drop("account_subtype").withColumns(row_keys), subtypes, join_keys
    ).drop(*row_keys)
    return joined.withColumn(
        "account_subtype", F.coalesce("account_subtype", F.lit(UNMAPPED_ACCOUNT))
    )
