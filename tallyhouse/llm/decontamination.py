"""Benchmark contamination detection with a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of positional shingles. A document span that contains at least ``t`` of a
window's ``m`` shingles must contain one of any ``m - t + 1`` of them, so only the ``m - t + 1`` rarest are joined with
the corpus. Length and position filters then prune most candidates, and the rest are verified word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import SetupError
from tallyhouse.llm.arrays import expand_groups, sizes_to_offsets, rolling_hashes
from tallyhouse.llm.documents import (
    DOC_KEY_TYPE,
    join_by_doc_key,
    select_keyed_texts,
    restore_columns,
)
from tallyhouse.llm.storage import materialize_result
from tallyhouse.llm.tasks import Columns, iter_chunk_slices, map_chunks, map_partitions
from tallyhouse.llm.words import LETTERS_AND_DIGITS, Words, split_words
from tallyhouse.operators.cleaning import require_columns
from tallyhouse.operators.keyed import look_up
from tallyhouse.runtime.scratch import materialize

_MAX_BLOOM_SLOTS = 2**21
_BLOOM_SHIFTS = (40, 46, 52, 58)
_PROBE_SCHEMA = f"doc {DOC_KEY_TYPE}, n_words long, shingle long, position long, context_start long, context string"
_PROBE_FIELDS = ("shingle", "position", "context_start", "context")
_PROBES_PER_BATCH = 2**14


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for matching benchmark windows and flagging a document as contaminated.

    window: words per window; a shorter, non-empty item forms a single window
    shingle: words per shingle; a shorter window forms a single shingle
    containment_percent: percentage of a window's shingles that must match at their offsets; 100 means an exact match
    contaminated_percent: percentage of a document's words that must be covered by matched windows
    """

    window: int = 13
    shingle: int = 3
    containment_percent: int = 100
    contaminated_percent: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.window, self.shingle) < 1
            or not 0 < self.containment_percent <= 100
        ):
            raise SetupError(
                "window and shingle must be at least 1, and containment_percent from 1 to 100"
            )


@dataclass(frozen=True)
class _Sieve:
    """A Bloom filter of at most 16 MiB that drops non-matching shingles before a shuffle.

    It has no false negatives. A very large benchmark produces more false positives, which the join then drops.
    """

    slots: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_Sieve":
        count, widths = shingles.agg(F.count("*"), F.collect_set("width")).first()
        slots = np.zeros(min(4 << count.bit_length(), _MAX_BLOOM_SLOTS), np.int64)
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
                for shift in _BLOOM_SHIFTS
            )
        )
        slot_masks = (
            shingles.groupBy(F.col("shingle").bitwiseAND(len(slots) - 1))
            .agg(F.bit_or(mask))
            .toArrow()
        )
        slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
        return cls(slots, widths)

    def sift(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of each shingle that passes the filter."""
        hashes = words.hashes()
        candidates = [np.empty((2, 0), np.int64)]
        for width in self.widths:
            shingles = rolling_hashes(hashes, width).view(np.int64)
            masks = reduce(
                np.bitwise_or,
                (1 << (shingles >> shift & 63) for shift in _BLOOM_SHIFTS),
            )
            starts = np.flatnonzero(
                self.slots[shingles & len(self.slots) - 1] & masks == masks
            )
            starts = starts[words.owners[starts] == words.owners[starts + width - 1]]
            candidates.append(np.stack([starts, shingles[starts]]))
        starts, shingles = np.concatenate(candidates, axis=1)
        return starts, shingles


def _words(texts: pa.Array) -> Words:
    return split_words(texts, LETTERS_AND_DIGITS, lower=True)


def _extract_windows(items: pa.RecordBatch, rules: ContaminationRules) -> Columns:
    words = _words(items["text"])
    item_indices, starts = words.windows(rules.window, keep_short=True)
    sizes = np.minimum(words.counts[item_indices], rules.window)
    widths = np.minimum(sizes, rules.shingle)

    window_indices, offsets = expand_groups(sizes - widths + 1)
    hashes = words.hashes()
    shingles = np.empty(len(window_indices), np.uint64)
    for width in np.unique(widths).tolist():
        has_width = widths[window_indices] == width
        shingles[has_width] = rolling_hashes(hashes, width)[
            (starts[window_indices] + offsets)[has_width]
        ]
    return {
        "item_id": items["item_id"].take(item_indices),
        "window": words.phrases(starts, starts + sizes),
        "size": sizes,
        "width": widths,
        "shingles": pa.LargeListArray.from_arrays(
            sizes_to_offsets(sizes - widths + 1), shingles.view(np.int64)
        ),
    }


def _count_shingles(chunk: pa.RecordBatch, sieve: _Sieve) -> Columns:
    shingles, counts = np.unique(
        sieve.sift(_words(chunk["text"]))[1], return_counts=True
    )
    return {"shingle": shingles, "frequency": counts}


def _select_prefix_shingles(
    texts: DataFrame, windows: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return each distinct window's rarest shingles with their ``offset``. Any match contains at least one of them."""
    tokens = windows.select(
        "window", "size", "width", F.posexplode("shingles").alias("offset", "shingle")
    ).distinct()
    tokens = materialize(tokens)
    counts = map_chunks(
        texts,
        partial(_count_shingles, sieve=_Sieve.of(tokens)),
        "shingle long, frequency long",
    )
    frequencies = materialize(
        counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    )

    by_rarity = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle", "offset"))
    ).alias("by_rarity")
    ordered = (
        tokens.join(frequencies, "shingle", "left")
        .groupBy("window", "size", "width")
        .agg(by_rarity)
    )
    ordered = ordered.withColumn(
        "needed",
        F.expr(f"(size(by_rarity) * {rules.containment_percent} + 99) div 100"),
    )
    prefix = F.slice(
        "by_rarity", 1, (F.size("by_rarity") - F.col("needed") + 1).cast("int")
    )
    return ordered.select("window", "size", "width", "needed", F.inline(prefix)).filter(
        F.isnotnull("frequency")
    )


def _generate_probes(
    batches: Iterator[pa.RecordBatch], sieve: _Sieve, window: int
) -> Iterator[Columns]:
    """Yield a word-count row for each text and a probe row for each candidate occurrence of a prefix shingle.

    A probe row holds the ``shingle`` and, as context, every word that a window containing it could cover.
    """
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"])
    ):
        words = _words(chunk["text"])
        yield {
            "doc": chunk["doc"],
            "n_words": words.counts,
            **dict.fromkeys(_PROBE_FIELDS, pa.nulls(len(chunk))),
        }
        all_positions, shingles = sieve.sift(words)
        for probe_slice in (
            slice(i, i + _PROBES_PER_BATCH)
            for i in range(0, len(shingles), _PROBES_PER_BATCH)
        ):
            positions = all_positions[probe_slice]
            doc_indices = words.owners[positions]
            doc_starts = words.offsets[doc_indices]
            doc_ends = words.offsets[doc_indices + 1]
            starts = np.maximum(positions - window + 1, doc_starts)
            ends = np.minimum(positions + window, doc_ends)
            probes = zip(
                _PROBE_FIELDS,
                (
                    shingles[probe_slice],
                    positions - doc_starts,
                    starts - doc_starts,
                    words.phrases(starts, ends),
                ),
            )
            yield {
                "doc": chunk["doc"].take(doc_indices),
                "n_words": words.counts[doc_indices],
                **dict(probes),
            }


def _salted_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, salting skewed keys with a hash of ``doc``."""
    return look_up(df.withColumn("draw", F.xxhash64("doc")), table, [key], "inner")


def _verify_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return every verified window match as ``doc``, ``window``, and its ``start`` and ``end`` word offsets."""
    candidates = _salted_join(probes, prefixes, "shingle").withColumn(
        "start", F.col("position") - F.col("offset")
    )
    in_bounds = candidates.filter(
        "size <= n_words and start between 0 and n_words - size"
    )
    aligned = in_bounds.withColumns(
        {
            "found": F.expr(
                "slice(split(context, ' '), int(greatest(start - context_start, 0)) + 1, size)"
            ),
            "wanted": F.split("window", " "),
        }
    )
    overlap = "size(filter(sequence(1, size - width + 1), i -> slice(found, i, width) = slice(wanted, i, width)))"
    return aligned.filter(f"{overlap} >= needed").selectExpr(
        "doc", "window", "start", "start + size as end"
    )


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(max_end.alias("reach"), total.alias("total"))

    return F.aggregate(spans, F.expr("struct(0L as reach, 0L as total)"), merge_span)[
        "total"
    ]


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    require_columns(benchmark, ("item_id", "text"), "the benchmark")
    texts = select_keyed_texts(docs)
    items = benchmark.selectExpr("string(item_id) as item_id", "string(text) as text")
    schema = "item_id string, window string, size int, width int, shingles array<long>"
    windows = materialize(
        map_chunks(items, partial(_extract_windows, rules=rules), schema)
    )
    prefixes = materialize(_select_prefix_shingles(texts, windows, rules))

    probe_fn = partial(_generate_probes, sieve=_Sieve.of(prefixes), window=rules.window)
    probes = materialize(map_partitions(texts, probe_fn, _PROBE_SCHEMA))
    matches = materialize(
        _verify_matches(probes.filter("shingle is not null"), prefixes)
    )

    spans = matches.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    doc_items = _salted_join(
        matches.select("doc", "window").distinct(),
        windows.select("window", "item_id"),
        "window",
    )
    item_ids = doc_items.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    result = probes.filter("shingle is null").drop(*_PROBE_FIELDS)
    result = result.join(materialize(spans.join(item_ids, "doc")), "doc", "left")
    result = result.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )
    result = result.withColumn("n_hit", _count_covered_words(F.col("spans")))
    meets_threshold = 100 * F.col("n_hit") >= rules.contaminated_percent * F.col(
        "n_words"
    )
    return result.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated`` for every input row.

    ``benchmark`` must have the columns ``item_id`` and ``text``. Words are runs of letters and digits, with ASCII
    letters lowercased. ``spans`` holds the word offsets of matched windows, ``n_hit`` counts the words they cover, and
    ``item_ids`` lists the distinct ids of the matched items as sorted strings. A null text in either input has no
    words. An item with a null id still matches but is omitted from ``item_ids``.
    """
    result = materialize_result(
        docs.sparkSession, lambda: _compute_contamination(docs, benchmark, rules)
    )
    return result.select(
        "doc.doc_id", "n_words", "spans", "item_ids", "n_hit", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    contaminated_keys = materialize_result(
        docs.sparkSession,
        lambda: _compute_contamination(docs, benchmark, rules)
        .filter("contaminated")
        .select("doc"),
    )
    return restore_columns(join_by_doc_key(docs, contaminated_keys, "left_anti"))
