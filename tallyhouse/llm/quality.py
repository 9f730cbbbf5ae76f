"""Rule-based quality filters that reject short or repetitive documents.

Repetition is measured exactly, for all repeat lengths at once, using a suffix array over each document's words.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import span_coverage_mask, group_sums
from tallyhouse.llm.suffix_arrays import SuffixArray
from tallyhouse.llm.tasks import Columns, build_text_udf_columns
from tallyhouse.llm.words import Words, split_words

_IS_SYMBOL_BYTE = bytes(chr(byte) in "#*$%&|<>" for byte in range(256))

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, repeated_fraction double, longest_repeat long
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter. A repeat is a word sequence that occurs at least twice in the same text.

    min_words: minimum word count required to pass the base rules
    short_repeat: minimum length, in words, of the repeats counted towards ``max_short_repeat_percent``
    max_short_repeat_percent: maximum percentage of words in those repeats allowed by the base rules
    min_repeat: minimum length, in words, of the repeats counted towards ``max_repeated_fraction``
    max_repeated_fraction: maximum fraction of word characters that those repeats may cover
    max_repeat: maximum length of any repeat, in words
    """

    min_words: int = 50
    short_repeat: int = 3
    max_short_repeat_percent: int = 50
    min_repeat: int = 5
    max_repeated_fraction: float = 0.3
    max_repeat: int = 200


def _count_duplicate_lines(words: Words) -> list[int]:
    counts = []
    for start, end in pairwise(words.source_offsets.tolist()):
        lines = [
            line
            for line in words.source[start:end].split(b"\n")
            if line and not line.isspace()
        ]
        counts.append(len(lines) - len(set(lines)))
    return counts


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> Columns:
    words = split_words(texts)
    # Prefix word codes with the text index so one suffix array covers the batch and repeats never cross texts.
    starts, lengths = SuffixArray(words.owners << 32 | words.codes).maximal_repeats()

    def build_repeat_mask(min_length: int) -> np.ndarray:
        is_long_enough = lengths >= min_length
        return span_coverage_mask(
            starts[is_long_enough],
            starts[is_long_enough] + lengths[is_long_enough],
            len(words),
        )

    word_lengths = (pc.utf8_length(words.vocabulary).to_numpy() - 1)[words.codes]
    word_chars = group_sums(word_lengths, words.offsets)
    repeat_words = group_sums(build_repeat_mask(rules.short_repeat), words.offsets)
    fraction = group_sums(
        word_lengths * build_repeat_mask(rules.min_repeat), words.offsets
    ) / np.maximum(word_chars, 1)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners[starts], lengths)
    symbol_offsets = np.flatnonzero(
        np.frombuffer(words.source.translate(_IS_SYMBOL_BYTE), bool)
    )

    failed = (words.counts < rules.min_words) | (
        100 * repeat_words > rules.max_short_repeat_percent * words.counts
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.source_offsets)),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": repeat_words,
        "base_failed": failed,
        "kept": ~failed
        & (fraction <= rules.max_repeated_fraction)
        & (longest_repeat <= rules.max_repeat),
        "repeated_fraction": fraction,
        "longest_repeat": longest_repeat,
    }


def with_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metric columns and a ``kept`` flag to each document. Does not shuffle.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words``, ``base_failed``, ``repeated_fraction`` and ``longest_repeat``. Repeats may
    overlap, and their first occurrence is also counted. All numeric metrics are zero for null or empty text.
    """
    return docs.withColumns(
        build_text_udf_columns(
            docs, partial(_compute_metrics, rules=rules), _METRICS_SCHEMA
        )
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to the rows that :func:`with_quality_metrics` flags as ``kept``, without adding columns."""
    return docs.filter(
        build_text_udf_columns(
            docs, partial(_compute_metrics, rules=rules), _METRICS_SCHEMA
        )["kept"]
    )
