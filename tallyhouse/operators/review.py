"""Select transactions for review by filter terms, by id, or by searching all columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import EmptySelectionError, SetupError
from tallyhouse.functions.literals import quoted
from tallyhouse.functions.matching import matches_any, find_contained_terms
from tallyhouse.functions.text import trim_to_null, match_key
from tallyhouse.functions.user_columns import (
    USER_COLUMNS,
    has_user_columns,
    get_optional_cell,
)
from tallyhouse.operators.cleaning import evaluate_once
from tallyhouse.operators.dimensions import attach_group
from tallyhouse.operators.keyed import (
    KEY_PART,
    first_per_key,
    filter_rows_with_id,
    last_per_key,
    look_up,
)
from tallyhouse.operators.ordered import with_group_totals, with_row_number
from tallyhouse.operators.term_join import with_matched_terms
from tallyhouse.schema import LEDGER_FIELDS, HOUSEHOLD, TRANSACTION_KEYS, TXN_KEY
from tallyhouse.sources.terms import Terms, count_terms

# Maps each term list to the column it is matched against.
DIMENSIONS = {
    "merchants": "merchant",
    "accounts": "account",
    "categories": "category",
    "groups": "group",
}

# A batch is sorted so that rows needing the same fix are adjacent. The leading sort key is the filtered dimension.
_SORT_KEYS = {
    "merchants": ("merchant", "account", "category"),
    "accounts": ("account", "merchant", "category"),
    "categories": ("category", "merchant", "account"),
    "groups": ("group", "category", "merchant"),
}

HIT_COLUMNS = [f"{dimension}_hit" for dimension in DIMENSIONS.values()]
_SEPARATOR = " | "

# Above roughly this many patterns, prefiltering rows with one combined regex is faster than testing each pattern.
_PATTERN_JOIN_THRESHOLD = 150


@dataclass(frozen=True)
class ReviewFilter:
    """Literal terms by list name. A row matches if any list's column contains one of its terms (equals, with ``exact``)."""

    terms: Mapping[str, Terms]
    exact: bool = False
    case_sensitive: bool = False

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.terms) - set(DIMENSIONS)):
            raise SetupError(
                f"unknown filter types {unknown}; choose from {list(DIMENSIONS)}"
            )

    @cached_property
    def dimensions(self) -> dict[str, Terms]:
        """The non-empty term lists, keyed by dimension."""
        return {
            DIMENSIONS[name]: terms
            for name, terms in self.terms.items()
            if count_terms(terms)
        }

    @property
    def sort_keys(self) -> Sequence[str]:
        """The columns to sort the review batch by."""
        return _SORT_KEYS[
            next(iter(self.terms)) if len(self.terms) == 1 else "merchants"
        ]


def _with_joined_hit(
    df: DataFrame, dimension: str, terms: DataFrame, review_filter: ReviewFilter
) -> DataFrame:
    """Add the dimension's ``*_hit`` column by joining to a table of terms. It is null where no term matches."""
    hit_col = f"{dimension}_hit"
    match_value = match_key(dimension, review_filter.case_sensitive)
    term_keys = terms.select(
        match_key("term", review_filter.case_sensitive).alias("term")
    ).distinct()
    if review_filter.exact:
        return look_up(
            df.withColumn("term", match_value),
            term_keys.withColumn(hit_col, F.lit(True)),
            ["term"],
        ).drop("term")
    return with_matched_terms(df, match_value, term_keys, **{hit_col: F.count("*")})


def find_first_matches(
    df: DataFrame, order: str, review_filter: ReviewFilter, categories: DataFrame
) -> DataFrame:
    """Return each transaction's first matching row, with a ``*_hit`` flag per dimension. Rows without an id never match.

    The group comes from the row's own group column if it has one, even if blank, and is otherwise looked up by category.
    """
    if "group" in review_filter.dimensions:
        joined = attach_group(
            df.withColumn("group", get_optional_cell(df, "group_name")),
            categories,
            default=None,
        )
        df = joined.withColumns(
            {"group": F.coalesce("group", "group_name"), "group_name": F.col("group")}
        )
    hit_exprs = dict.fromkeys(HIT_COLUMNS, F.lit(False))
    for dimension, terms in review_filter.dimensions.items():
        hit_col = f"{dimension}_hit"
        if isinstance(terms, DataFrame):
            df, hit_exprs[hit_col] = _with_joined_hit(
                df, dimension, terms, review_filter
            ), F.isnotnull(hit_col)
        else:
            hit_exprs[hit_col] = matches_any(
                dimension,
                terms,
                exact=review_filter.exact,
                case_sensitive=review_filter.case_sensitive,
            )
    return first_per_key(
        filter_rows_with_id(
            evaluate_once(df, **hit_exprs).filter(" or ".join(HIT_COLUMNS))
        ),
        TRANSACTION_KEYS,
        order,
    )


def with_first_term(df: DataFrame, column: str, terms: Terms) -> DataFrame:
    """Filter to rows whose ``column`` contains any of the terms, ignoring case, and add the first listed match as ``term``."""
    if isinstance(terms, DataFrame):
        normalized_terms = terms.withColumns(
            {"listed": F.col("term"), "term": match_key("term")}
        )
        joined = with_matched_terms(
            df,
            match_key(column),
            normalized_terms,
            _first=F.min(F.struct("line_no", "listed"))["listed"],
        )
        return joined.dropna(subset="_first").withColumnRenamed("_first", "term")
    matches = evaluate_once(
        df.filter(matches_any(column, terms)), _key=match_key(column)
    )
    return matches.withColumn(
        "term", F.get(find_contained_terms("_key", terms), 0)
    ).drop("_key")


def review_batch(
    df: DataFrame,
    order: str,
    review_filter: ReviewFilter,
    categories: DataFrame,
    staged: DataFrame | None = None,
) -> DataFrame:
    """Return matching transactions not yet ``staged``, numbered per household with the most frequent leading sort key first."""
    matches = find_first_matches(df, order, review_filter, categories)
    if staged is not None:
        matches = look_up(
            matches,
            filter_rows_with_id(staged).select(*TRANSACTION_KEYS).distinct(),
            TRANSACTION_KEYS,
            "left_anti",
        )
    leading_key, *other_keys = [
        match_key(key, review_filter.case_sensitive)
        for key in (*review_filter.sort_keys, "txn_id")
    ]
    with_counts = with_group_totals(
        matches.withColumn("_pile", leading_key),
        [HOUSEHOLD, "_pile"],
        _pile_rows=F.count("*"),
    )
    ranked = with_row_number(
        with_counts, [HOUSEHOLD], [F.desc("_pile_rows"), "_pile", *other_keys, order]
    )
    return ranked.select("pos", *map(quoted, df.columns), *HIT_COLUMNS)


def count_filter_hits(
    df: DataFrame, order: str, review_filter: ReviewFilter, categories: DataFrame
) -> DataFrame:
    """Count scanned rows, selected rows and hits per term list for each household. A selected row can hit several lists."""
    scanned = df.groupBy(HOUSEHOLD).agg(F.count("*").alias("rows_scanned"))
    selected = (
        find_first_matches(
            df.select(order, HOUSEHOLD, *_get_matched_columns(df)),
            order,
            review_filter,
            categories,
        )
        .groupBy(HOUSEHOLD)
        .agg(
            F.count("*").alias("rows_selected"),
            *[F.count_if(hit_col).alias(f"{hit_col}s") for hit_col in HIT_COLUMNS],
        )
    )
    return scanned.join(selected, HOUSEHOLD, "left").fillna(0, selected.columns[1:])


def _get_matched_columns(df: DataFrame) -> list[str]:
    match_cols = (
        "txn_id",
        "merchant",
        "account",
        "category",
        "group_name",
        USER_COLUMNS,
    )
    return [name for name in match_cols if name in df.columns]


def parse_requested_ids(requests: DataFrame) -> DataFrame:
    """Parse each household's free-text id lists into distinct ids, numbered by first occurrence."""
    tokens = F.posexplode(F.split("id_list", r"(?U)[,;\s]+")).alias("place", TXN_KEY)
    ids = requests.select(HOUSEHOLD, "request_no", tokens).filter(f"{TXN_KEY} <> ''")
    deduplicated = first_per_key(ids, TRANSACTION_KEYS, "request_no", "place")
    return with_row_number(deduplicated, [HOUSEHOLD], ["request_no", "place"]).select(
        *TRANSACTION_KEYS, "pos"
    )


def get_rows_for_ids(ledger: DataFrame, requested: DataFrame) -> DataFrame:
    """Join each requested id to its last ledger row. ``found`` is false for unmatched ids."""
    matched_rows = look_up(
        filter_rows_with_id(ledger),
        requested.select(*TRANSACTION_KEYS),
        TRANSACTION_KEYS,
        "left_semi",
    ).drop(KEY_PART)
    joined = requested.join(
        last_per_key(matched_rows, TRANSACTION_KEYS, "row_no"),
        list(TRANSACTION_KEYS),
        "left",
    )
    return joined.withColumnRenamed(TXN_KEY, "requested_id").withColumn(
        "found", F.isnotnull("row_no")
    )


def _with_matched_patterns(
    df: DataFrame, search_text: Column, patterns: Terms, case_sensitive: bool
) -> DataFrame:
    """Add ``_found``: the patterns in ``search_text``, in their original form and order. Unmatched rows may be dropped."""
    if isinstance(patterns, DataFrame):
        normalized_patterns = patterns.withColumns(
            {"listed": F.col("term"), "term": match_key("term", case_sensitive)}
        )
        sorted_matches = F.sort_array(F.collect_list(F.struct("line_no", "listed")))[
            "listed"
        ]
        return with_matched_terms(
            df, search_text, normalized_patterns, _found=sorted_matches
        )
    searchable = evaluate_once(df, _line=search_text)
    if len(patterns) > _PATTERN_JOIN_THRESHOLD:
        searchable = searchable.filter(
            matches_any("_line", patterns, case_sensitive=case_sensitive)
        )
    matched_patterns = find_contained_terms(
        "_line", patterns, case_sensitive=case_sensitive
    )
    return evaluate_once(searchable, _found=matched_patterns).drop("_line")


def search_cells(
    df: DataFrame,
    patterns: Terms,
    *,
    case_sensitive: bool = False,
    columns: Sequence[str] = LEDGER_FIELDS,
) -> DataFrame:
    """Return rows whose concatenated ``columns`` and user columns contain a literal pattern, adding ``matched_patterns``."""
    if not count_terms(patterns):
        raise EmptySelectionError("no search pattern is given")
    user_values = (
        [F.transform(USER_COLUMNS, lambda column: trim_to_null(column.value))]
        if has_user_columns(df)
        else []
    )
    search_text = F.concat_ws(
        _SEPARATOR, *[trim_to_null(quoted(name)) for name in columns], *user_values
    )
    searched = _with_matched_patterns(
        df,
        search_text if case_sensitive else F.lower(search_text),
        patterns,
        case_sensitive,
    )
    matches = searched.filter("size(_found) > 0").withColumn(
        "matched_patterns", F.array_join("_found", _SEPARATOR)
    )
    return matches.drop("_found")
