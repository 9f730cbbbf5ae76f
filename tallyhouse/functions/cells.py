"""Parsers for amounts, dates and boolean flags. Each returns null for blank or invalid text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.literals import ColumnOrName, as_column, collection_literal
from tallyhouse.functions.text import (
    trim_to_null,
    empty_as_null,
    is_not_blank,
    split_tags,
    trim_whitespace,
)
from tallyhouse.schema import MONEY_TYPE

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("true", "1", "yes", "y")
FALSE_VALUES = ("false", "0", "no", "n")

# Boolean strings written by exports and spreadsheets. These are looked up directly, without trimming or lowercasing.
_EXPORTED_FLAGS = {"False": False, "True": True, "FALSE": False, "TRUE": True}

_PLAIN_AMOUNT = r"^-?[0-9]++\.[0-9]++\z"
_PARENTHESISED_AMOUNT = r"(?sU)^\s*+\([\s$,]*+[+-]?+(.*)\)\s*+\z"
_DIGITS = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
# Casting a decimal like 1e-999999999 would exhaust memory, so exponents over five digits never reach the cast.
_NUMBER = rf"(?U)^\s*+([+-]?{_DIGITS}(?:[eE][+-]?0*[0-9]{{1,5}})?)\s*+\z"
_ZERO_OR_UNDERFLOW = rf"(?U)^\s*+[+-]?(?:(?=[0.]++[eE]){_DIGITS}[eE][+-]?[0-9]++|{_DIGITS}[eE]-0*+[0-9]{{6,}})\s*+\z"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _null_unless_matches(text: ColumnOrName, regex: str) -> Column:
    return F.when(F.rlike(text, F.lit(regex)), as_column(text))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount such as ``-12.5``, ``$1,200``, ``1e3`` or ``(45.00)``, where parentheses mean a negative value.

    Cents are rounded half away from zero. Plain decimals, the most common case, take a fast path that skips cleanup.
    """
    cleaned = F.translate(
        F.regexp_replace(text, _PARENTHESISED_AMOUNT, "-$1"), "$,", ""
    )
    number = F.regexp_extract(
        F.regexp_replace(cleaned, _ZERO_OR_UNDERFLOW, "0"), _NUMBER, 1
    )
    return F.coalesce(_null_unless_matches(text, _PLAIN_AMOUNT), number).try_cast(
        MONEY_TYPE
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in yyyy-M-d, M/d/yyyy or M/d/yy format. Two-digit years map to 1969-2068."""
    normalized = F.regexp_replace(trim_whitespace(text), r"/(69|[7-9][0-9])\z", "/19$1")
    normalized = F.regexp_replace(normalized, r"/([0-9]{2})\z", "/20$1")
    normalized = F.regexp_replace(
        normalized, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "$3-$1-$2"
    )
    return F.coalesce(
        _null_unless_matches(text, _ISO_DATE),
        F.regexp_extract(normalized, _ISO_DATE, 0),
    ).try_cast("date")


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a nullable boolean. Stricter than a cast, which would also accept ``t`` and ``f``."""
    flag_map = collection_literal(
        dict.fromkeys(TRUE_VALUES, True) | dict.fromkeys(FALSE_VALUES, False),
        "map<string,boolean>",
    )
    exact_match = F.try_element_at(
        collection_literal(_EXPORTED_FLAGS, "map<string,boolean>"), text
    )
    return F.coalesce(
        exact_match, F.try_element_at(flag_map, F.lower(trim_whitespace(text)))
    )


def is_true(text: ColumnOrName) -> Column:
    """Check whether a flag is explicitly true. Never returns null."""
    return F.equal_null(parse_flag(text), F.lit(True))


def is_false(text: ColumnOrName) -> Column:
    """Check whether a flag is explicitly false. Never returns null."""
    return F.equal_null(parse_flag(text), F.lit(False))


PARSERS = {
    "txn_date": parse_date,
    "amount": parse_amount,
    "hidden": parse_flag,
    "needs_review": parse_flag,
}


def parse_cell(col_name: str) -> Column:
    """Parse a column to its target type. Text columns are unchanged, except that empty strings become null."""
    return PARSERS.get(col_name, empty_as_null)(col_name)


def is_invalid(col_name: str, text: ColumnOrName | None = None) -> Column:
    """Check whether a date, amount or flag column (or ``text``, if given) is non-blank but fails to parse."""
    text = col_name if text is None else text
    return F.isnull(PARSERS[col_name](text)) & is_not_blank(text)


def canonicalize_cell(col_name: str, text: ColumnOrName) -> Column:
    """Return the canonical string for a value of ``col_name``, so that comparisons ignore formatting."""
    if col_name in PARSERS:
        return PARSERS[col_name](text).cast("string")
    if col_name == "tags":
        return F.array_join(split_tags(text), ",")
    return trim_to_null(text)


def differs(col_name: str, left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two values of ``col_name`` differ after canonicalization. Identical strings skip parsing."""
    return ~(
        F.equal_null(left, right)
        | F.equal_null(
            canonicalize_cell(col_name, left), canonicalize_cell(col_name, right)
        )
    )


def join_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
