"""Helpers for trimming, normalizing and tokenizing user-entered text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.literals import ColumnOrName
from tallyhouse.schema import BLANK

# Characters with the Unicode White_Space property, equivalent to (?U)\s in Spark regexes.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` removes only spaces."""
    return F.regexp_extract(text, r"(?sU)\S.*(?<!\s)", 0)


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null. Whitespace is preserved."""
    return F.nullif(text, F.lit(""))


def null_as_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return empty_as_null(trim_whitespace(text))


def is_not_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character. Never returns null."""
    return F.rlike(null_as_empty(text), F.lit(r"(?U)\S"))


def label(text: ColumnOrName) -> Column:
    """Return the trimmed text for display in reports, with a placeholder for blank values."""
    return F.coalesce(trim_to_null(text), F.lit(BLANK))


def match_key(text: ColumnOrName, case_sensitive: bool = False) -> Column:
    """Return the key used for search matching: trimmed, lowercased unless ``case_sensitive``, and never null."""
    key = null_as_empty(trim_whitespace(text))
    return key if case_sensitive else F.lower(key)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, and collapse consecutive whitespace to a single space."""
    return F.regexp_replace(F.lower(trim_whitespace(text)), r"(?U)\s+", " ")


def normalize_term(term: str) -> str:
    """Normalize a search term the same way :func:`normalize_text` normalizes a column."""
    return re.sub(f"[{WHITE_SPACE}]+", " ", term.strip(WHITE_SPACE).lower())


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each sequence of letters. ``initcap`` alone treats only spaces as word boundaries."""
    return F.array_join(
        F.transform(F.split(text, r"(?<=\P{L})(?=\p{L})"), F.initcap), ""
    )


def extract_words(text: ColumnOrName, min_length: int) -> Column:
    """Extract the distinct lowercased words of at least ``min_length`` letters. Null yields an empty array."""
    words = F.regexp_extract_all(
        F.lower(null_as_empty(text)), F.lit(rf"\p{{L}}{{{min_length},}}"), 0
    )
    return F.array_distinct(words)


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams. The text must be at least three code points long."""
    start_positions = F.sequence(F.lit(1), F.length(text) - 2)
    return F.array_distinct(
        F.transform(start_positions, lambda start: F.substring(text, start, 3))
    )


def split_tags(tags: ColumnOrName) -> Column:
    """Split a comma-separated string into trimmed, non-empty tags, preserving order and duplicates."""
    return F.array_remove(
        F.split(trim_whitespace(null_as_empty(tags)), r"(?U)(?:(?<!\s)\s++)?,\s*+"), ""
    )


def deduplicate_ignore_case(names: ColumnOrName) -> Column:
    """Deduplicate an array case-insensitively, keeping the first occurrence of each value."""
    lowercased = F.transform(names, F.lower)
    return F.filter(
        names, lambda name, index: F.array_position(lowercased, F.lower(name)) > index
    )
