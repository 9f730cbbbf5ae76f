"""Text matching against lists of literal terms and wildcard patterns."""

import re
from collections.abc import Collection, Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.literals import ColumnOrName, collection_literal
from tallyhouse.functions.text import (
    WHITE_SPACE,
    match_key,
    normalize_text,
    normalize_term,
)

_NEVER_MATCH = "(?!)"
_WILDCARD_TOKEN = re.compile(
    r"\[(!?)(\][^\]]*|(?<=!)[^\]]+|[^!\]][^\]]*)\]|.", re.DOTALL
)


def _escape_regex(text: str) -> str:
    return "".join(
        char if char.isascii() and char.isalnum() else f"\\x{{{ord(char):x}}}"
        for char in text
    )


def _build_trie_regex(terms: Collection[str]) -> str:
    """Build a regex that matches any of the terms, factoring out common prefixes to keep long lists efficient."""
    branches = []
    for first_char, group in groupby(sorted(terms), key=lambda term: term[:1]):
        group_terms = list(group)
        prefix = commonprefix(group_terms)
        suffix_regex = (
            _build_trie_regex({term[len(prefix) :] for term in group_terms})
            if first_char and len(group_terms) > 1
            else ""
        )
        branches.append(_escape_regex(prefix) + suffix_regex)
    return f"(?:{'|'.join(branches)})" if branches else _NEVER_MATCH


def term_match_key(term: str, case_sensitive: bool = False) -> str:
    """Return a search term's match key: trimmed, and lowercased unless ``case_sensitive``."""
    key = term.strip(WHITE_SPACE)
    return key if case_sensitive else key.lower()


def matches_any(
    text: ColumnOrName,
    terms: Sequence[str],
    *,
    exact: bool = False,
    case_sensitive: bool = False,
) -> Column:
    """Check whether the trimmed text contains (or equals, if ``exact``) any literal term. Never returns null."""
    pattern = _build_trie_regex(
        {term_match_key(term, case_sensitive) for term in terms} - {""}
    )
    return F.rlike(
        match_key(text, case_sensitive), F.lit(rf"^{pattern}\z" if exact else pattern)
    )


def find_contained_terms(
    key_col: str, terms: Sequence[str], *, case_sensitive: bool = False
) -> Column:
    """Return the terms found in ``key_col``, in their original form and order. The column must hold a ``match_key``."""
    entries = [
        {"key": term_match_key(term, case_sensitive), "term": term} for term in terms
    ]
    terms_array = collection_literal(
        [entry for entry in entries if entry["key"]],
        "array<struct<key:string,term:string>>",
    )
    return F.filter(terms_array, lambda entry: F.contains(key_col, entry["key"]))[
        "term"
    ]


def _build_character_class(members: str, negated: bool) -> str:
    ranges = [
        (low, high or low)
        for low, high in re.findall(r"(.)(?:-(.))?", members, re.DOTALL)
    ]
    class_body = "".join(
        f"{_escape_regex(low)}-{_escape_regex(high)}"
        for low, high in ranges
        if low <= high
    )
    if not class_body:
        return "." if negated else _NEVER_MATCH
    return f"[{'^' if negated else ''}{class_body}]"


def wildcard_regex(term: str) -> str:
    """Convert a category term to a regex for matching against ``normalize_text`` output.

    A term containing ``*`` or ``?`` must match the whole text, and may also use character classes such as ``[a-c]``
    and ``[!a-c]``. Any other term is matched as a literal substring.
    """
    term = normalize_term(term)
    if not {"*", "?"} & set(term):
        return _escape_regex(term) or _NEVER_MATCH
    segments = [""]
    for token in _WILDCARD_TOKEN.finditer(term):
        if token[0] == "*":
            segments.append("")
        elif token[2]:
            segments[-1] += _build_character_class(token[2], negated=bool(token[1]))
        else:
            segments[-1] += "." if token[0] == "?" else _escape_regex(token[0])
    # Atomic groups pin each middle segment to its first match, so many wildcards cannot cause catastrophic backtracking.
    middle = "".join(f"(?>.*?{segment})" for segment in segments[1:-1])
    suffix = f".*{segments[-1]}" if len(segments) > 1 else ""
    return rf"(?s)^{segments[0]}{middle}{suffix}\z"


def name_regex(term: str) -> str:
    """Build a regex that matches ``normalize_text`` output only if it equals the normalized term."""
    return rf"^{_escape_regex(normalize_term(term)) or _NEVER_MATCH}\z"


def matches_any_regex(text: ColumnOrName, regexes: Sequence[str]) -> Column:
    """Check whether the normalized text matches any of the regexes."""
    return F.rlike(
        normalize_text(text),
        F.lit("|".join(f"(?:{regex})" for regex in regexes) or _NEVER_MATCH),
    )
