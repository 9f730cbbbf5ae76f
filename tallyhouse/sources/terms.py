"""Search term lists. Short lists are inlined into the query plan, and long lists are joined as DataFrames."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import WHITE_SPACE, trim_to_null

# An ordered sequence of terms, or a DataFrame with ``line_no`` and ``term`` columns.
Terms = Sequence[str] | DataFrame

# Maximum number of lines in a list that must be inlined into the query plan because it uses wildcards.
MAX_TERM_LINES = 100_000


class TermLine(NamedTuple):
    """A trimmed, non-blank line of a term list."""

    line_no: int
    text: str


def parse_term_lines(lines_df: DataFrame, *, comments: bool = True) -> DataFrame:
    """Return the ``line_no`` and trimmed ``term`` of each non-blank line, skipping ``#`` lines if ``comments`` is true."""
    terms_df = lines_df.select(
        "line_no", trim_to_null("line_text").alias("term")
    ).dropna(subset="term")
    return terms_df.filter(~F.col("term").startswith("#")) if comments else terms_df


def count_terms(terms: Terms) -> int:
    """Return the number of terms, including duplicates."""
    return terms.count() if isinstance(terms, DataFrame) else len(to_term_lines(terms))


def load_term_lists(
    lines_df: DataFrame, max_lines: int
) -> dict[str, list[TermLine]] | None:
    """Collect the non-blank lines of each list in order. Return None if the table has more than ``max_lines`` rows."""
    rows = lines_df.select("line_no", "list_name", "line_text").take(max_lines + 1)
    if len(rows) > max_lines:
        return None
    lines_by_list = defaultdict(list)
    for line_no, list_name, line_text in sorted(rows, key=lambda row: row.line_no):
        if text := (line_text or "").strip(WHITE_SPACE):
            lines_by_list[list_name].append(TermLine(line_no, text))
    return dict(lines_by_list)


def without_comments(lines: Sequence[TermLine]) -> list[TermLine]:
    """Return the lines that do not start with ``#``."""
    return [line for line in lines if not line.text.startswith("#")]


def to_term_lines(terms: Sequence[str]) -> list[TermLine]:
    """Convert terms passed as an option to trimmed, numbered lines, dropping blank ones."""
    trimmed_terms = (term.strip(WHITE_SPACE) for term in terms)
    return [
        TermLine(line_no, text) for line_no, text in enumerate(trimmed_terms, 1) if text
    ]
