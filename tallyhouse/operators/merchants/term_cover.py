"""Greedily select the merchant search terms that cover the most rows in the review queue."""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import collection_literal
from tallyhouse.functions.text import extract_words
from tallyhouse.runtime.scratch import materialize

# Candidate words per pass over the data. Rows are grouped by the subset they contain, giving at most 2^16 groups.
_MAX_CANDIDATES = 16

_PICKS_SCHEMA = (
    "array<struct<round_no:int,term:string,newly_covered:bigint,still_open:bigint>>"
)


def _iter_greedy_picks(uncovered: DataFrame) -> Iterator[tuple[str, int]]:
    """Yield as many greedy picks, with their marginal gains, as one batch of top candidates can determine.

    Gains never increase, so a candidate that still beats the best non-candidate is guaranteed to be the next pick.
    """
    gains = (
        uncovered.select(F.explode("words").alias("word"), "rows")
        .groupBy("word")
        .agg(F.sum("rows").alias("gain"))
    )
    top_words = gains.orderBy(F.desc("gain"), "word").take(_MAX_CANDIDATES + 1)
    candidates = [row.word for row in top_words[:_MAX_CANDIDATES]]
    best_non_candidate = min(
        ((-row.gain, row.word) for row in top_words[_MAX_CANDIDATES:]), default=(0, "")
    )
    matched_candidates = F.array_intersect(
        collection_literal(candidates, "array<string>"), "words"
    )
    subset_counts = (
        uncovered.groupBy(matched_candidates).agg(F.sum("rows")).collect()
        if candidates
        else []
    )
    while True:
        candidate_gains = Counter()
        for words, row_count in subset_counts:
            candidate_gains.update(dict.fromkeys(words, row_count))
        best = min(
            ((-gain, word) for word, gain in candidate_gains.items()),
            default=best_non_candidate,
        )
        if best >= best_non_candidate:
            return
        yield best[1], -best[0]
        subset_counts = [
            (words, row_count)
            for words, row_count in subset_counts
            if best[1] not in words
        ]


def _picks_to_dataframe(
    queue: DataFrame, picks: Sequence[tuple[str, int]], uncovered_count: int
) -> DataFrame:
    records = []
    for round_no, (term, gain) in enumerate(picks, 1):
        uncovered_count -= gain
        records.append(
            {
                "round_no": round_no,
                "term": term,
                "newly_covered": gain,
                "still_open": uncovered_count,
            }
        )
    return queue.sparkSession.range(0, 1, 1, 1).select(
        F.inline(collection_literal(records, _PICKS_SCHEMA))
    )


def compute_term_cover(
    queue: DataFrame, term_count: int = 20, min_length: int = 3
) -> DataFrame:
    """Compute greedy maximum coverage: each ``term`` is the merchant word that matches the most uncovered rows."""
    merchant_counts = queue.groupBy("merchant").agg(F.count("*").alias("rows"))
    tokenized = materialize(
        merchant_counts.select(
            extract_words("merchant", min_length).alias("words"), "rows"
        )
    )
    picks: list[tuple[str, int]] = []
    while len(picks) < term_count:
        is_covered = F.arrays_overlap(
            "words", collection_literal([term for term, _ in picks], "array<string>")
        )
        if not (new_picks := list(_iter_greedy_picks(tokenized.filter(~is_covered)))):
            break
        picks += new_picks
    return _picks_to_dataframe(
        queue, picks[:term_count], tokenized.agg(F.sum("rows")).first()[0] or 0
    )
