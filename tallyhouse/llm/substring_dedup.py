"""Exact substring deduplication across a corpus, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so the text is partitioned by content instead:

1. A window's *anchor* is its minimizer (smallest n-gram hash), so equal windows have equal anchors. Consecutive
   windows that share an anchor form a *passage*. A passage with a unique anchor cannot contain a duplicate window.
2. The remaining passages are sharded by anchor. Exact duplicates are collapsed into one row with their count and
   earliest position. Passages with a skewed anchor are split into single windows, which are sharded by text.
3. Each shard indexes its passages and queries the index with them: once for the first occurrence, and once for all
   later copies. It emits the intervals where the matching statistics reach the window length against an earlier
   occurrence. These intervals are joined back to the documents, and nothing else is removed.

Short hashes are used only for partitioning. Matching compares the actual words, and passage IDs are 128-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.errors import SetupError
from tallyhouse.llm.arrays import (
    binary_array,
    span_coverage_mask,
    factorize,
    expand_groups,
    group_sums,
    sizes_to_offsets,
    is_run_start,
    rolling_hashes,
    build_struct_lists,
)
from tallyhouse.llm.documents import (
    DOC_KEY_TYPE,
    join_by_doc_key,
    select_keyed_texts,
    restore_columns,
)
from tallyhouse.llm.fm_index import FMIndex
from tallyhouse.llm.storage import materialize_result
from tallyhouse.llm.tasks import (
    Columns,
    map_chunks,
    map_shards,
    build_text_udf_columns,
    compute_shard_count,
)
from tallyhouse.llm.words import Words, hash_words, split_words
from tallyhouse.operators.keyed import look_up
from tallyhouse.runtime.scratch import materialize

_LOWER_HALF = np.uint64(2**32 - 1)

_RUN = f"doc {DOC_KEY_TYPE}, start int, windows int"
_PASSAGE = f"text string, name binary, doc {DOC_KEY_TYPE}, start int"
_REPORT = f"name binary, doc {DOC_KEY_TYPE}, origin int, start int, windows int"
_RESULT = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost minimum's position in each sliding window of ``width`` hashes, by their upper 32 bits."""
    packed = hashes & ~_LOWER_HALF | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, width - span):
        packed = np.minimum(packed[:-step], packed[step:])
        span = span + step
    return (packed & _LOWER_HALF).view(np.int64)


def _compute_anchor_runs(chunk: pa.RecordBatch, window: int) -> Columns:
    """Return the passages in a chunk as runs of consecutive windows that share the same anchor occurrence.

    ``recurs`` flags anchors that already occur more than once within the chunk.
    """
    hashes, offsets = hash_words(chunk["text"])
    doc_indices, starts = expand_groups(np.maximum(np.diff(offsets) - window + 1, 0))
    ngram_size = max(2 * window // 5, 1)
    ngram_hashes = rolling_hashes(hashes, ngram_size)
    positions = _find_minimizer_positions(ngram_hashes, window - ngram_size + 1)[
        offsets[doc_indices] + starts
    ]

    run_starts = np.flatnonzero(is_run_start(positions))
    anchors = ngram_hashes[positions[run_starts]]
    *_, codes = factorize(anchors)
    return {
        "doc": chunk["doc"].take(doc_indices[run_starts]),
        "start": starts[run_starts],
        "windows": np.diff(run_starts, append=len(starts)),
        "anchor": anchors.view(np.int64),
        "recurs": np.bincount(codes)[codes] > 1,
    }


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Collect each document's passages whose anchor occurs more than once in the corpus.

    Anchors that repeat within a chunk bypass the join, which limits skew to at most one row per anchor per chunk.
    """
    runs = materialize(
        map_chunks(
            texts,
            partial(_compute_anchor_runs, window=window),
            f"{_RUN}, anchor long, recurs boolean",
        )
    )
    repeated_anchors = materialize(
        runs.groupBy("anchor").count().filter(F.col("count") > 1).select("anchor")
    )
    candidates = F.collect_set(F.struct("start", "windows", "anchor")).alias("suspects")
    cross_chunk_runs = runs.filter("not recurs").join(
        repeated_anchors, "anchor", "left_semi"
    )
    return (
        runs.filter("recurs")
        .unionByName(cross_chunk_runs)
        .groupBy("doc")
        .agg(candidates)
    )


def _flatten_runs(
    runs: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's document index, first window and exclusive end, with windows as chunk-level word offsets."""
    doc_indices, _ = expand_groups(runs.value_lengths().fill_null(0).to_numpy())
    starts = words.offsets[doc_indices] + runs.flatten().field("start").to_numpy()
    return doc_indices, starts, starts + runs.flatten().field("windows").to_numpy()


def _extract_passages(chunk: pa.RecordBatch, window: int) -> Columns:
    words = split_words(chunk["text"])
    doc_indices, starts, ends = _flatten_runs(chunk["suspects"], words)
    texts = words.phrases(starts, ends + window - 1)
    return {
        "anchor": chunk["suspects"].flatten().field("anchor"),
        "text": texts,
        "name": list(map(xxh3_128_digest, texts)),
        "doc": chunk["doc"].take(doc_indices),
        "start": starts - words.offsets[doc_indices],
    }


def _deduplicate_passages(passages: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate passages by ``keys``, keeping the earliest position and the total count in ``copies``."""
    copies = F.sum("copies") if "copies" in passages.columns else F.count("*")
    aggregated = passages.groupBy(*keys).agg(
        copies.alias("copies"), F.min(F.struct("doc", "start")).alias("place")
    )
    return aggregated.select(*keys, "copies", "place.*")


def _extract_windows(chunk: pa.RecordBatch, window: int) -> Columns:
    """Explode passages into one row per window, with the parent's ID (``whole``) and the offset in it (``shift``)."""
    words = split_words(chunk["text"])
    passage_indices, starts = words.windows(window)
    texts = words.phrases(starts, starts + window)
    shifts = starts - words.offsets[passage_indices]
    return {
        "text": texts,
        "name": list(map(xxh3_128_digest, texts)),
        "doc": chunk["doc"].take(passage_indices),
        "start": chunk["start"].to_numpy()[passage_indices] + shifts,
        "copies": chunk["copies"].take(passage_indices),
        "whole": _names(chunk["text"]).take(passage_indices),
        "shift": shifts,
    }


def _names(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(xxh3_128_digest, texts.cast(pa.binary()).to_pylist()),
        pa.binary(),
        size=len(texts),
    )


def _assign_shards(
    distinct: DataFrame, window: int, max_crowd: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each passage a ``shard`` so that equal windows are co-located and shard sizes are balanced.

    Passages with a skewed anchor are split into single windows, which are also returned as the second DataFrame.
    """
    is_skewed = F.col("passages") > max_crowd
    size_aggs = F.count("*").alias("passages"), F.sum(F.octet_length("text")).alias(
        "bytes"
    )
    anchor_stats = materialize(distinct.groupBy("anchor").agg(*size_aggs))
    skewed_anchors = materialize(anchor_stats.filter(is_skewed).select("anchor"))
    total_bytes = (
        anchor_stats.agg(
            F.sum(F.col("bytes") * F.when(is_skewed, window).otherwise(1))
        ).first()[0]
        or 0
    )

    def with_shard(passages: DataFrame, shard_key: str) -> DataFrame:
        shard = F.pmod(
            F.xxhash64(shard_key),
            F.lit(compute_shard_count(distinct, total_bytes, shard_bytes)),
        )
        return passages.select("text", shard.alias("shard"), "copies", "doc", "start")

    skewed, unskewed = (
        look_up(distinct, skewed_anchors, ["anchor"], how)
        for how in ("left_semi", "left_anti")
    )
    schema = f"{_PASSAGE}, copies long, whole binary, shift int"
    windows = materialize(
        map_chunks(skewed, partial(_extract_windows, window=window), schema)
    )
    return (
        with_shard(unskewed, "anchor").union(
            _deduplicate_passages(with_shard(windows, "text"), "text", "shard")
        ),
        windows,
    )


def _search_shard(shard: pa.Table, window: int) -> Columns:
    """Find the runs of duplicate windows in a shard.

    Each row is a run of ``windows`` at offset ``start`` in a passage that first occurs at ``doc`` and ``origin``.
    Rows with a null ``name`` apply to that first occurrence; rows with a passage ID apply to all its later copies.
    """
    positions = shard.select(["doc", "start"]).flatten()
    doc_ids = positions["doc.doc_id"]
    sort_keys = (
        positions["start"],
        positions["doc.text_hash"],
        doc_ids.fill_null(0),
        pc.is_valid(doc_ids),
    )
    shard = (
        shard.take(np.lexsort([key.to_numpy() for key in sort_keys]))
        .combine_chunks()
        .to_batches()[0]
    )

    words = split_words(shard["text"])
    origins = shard["start"].to_numpy()
    # Symbol 1 is a separator that prevents matches from crossing passage boundaries.
    symbols = np.insert(words.codes + 2, words.offsets[1:], 1)
    index, (passage_indices, starts) = FMIndex(symbols), words.windows(window)

    # First occurrences are in the index, so a window there is a duplicate only if it also matches at an earlier position.
    # All windows of a passage contain the overlap of its first and last window, so skip passages where that is unique.
    separator_counts = np.arange(len(origins))
    overlaps = np.maximum(2 * window - words.counts, 0)
    overlap_matches, _ = index.matching_statistics(
        symbols, words.offsets[:-1] + separator_counts + window, overlaps, min_count=2
    )
    passage_indices, starts = np.stack([passage_indices, starts]).compress(
        (overlap_matches == overlaps)[passage_indices], axis=1
    )
    lengths, index_rows = index.matching_statistics(
        symbols, starts + passage_indices + window, window, min_count=2
    )
    matches = np.flatnonzero(lengths >= window)
    repeats = np.delete(matches, np.unique(index_rows[matches], return_index=True)[1])
    run_starts = np.flatnonzero(
        is_run_start(
            starts[repeats] + passage_indices[repeats] - np.arange(len(repeats))
        )
    )
    run_passages = passage_indices[repeats[run_starts]]
    run_lengths = np.diff(run_starts, append=len(repeats))

    # Later copies are not indexed, so any match counts for them, and one query covers all windows of a passage.
    duplicated = np.flatnonzero(shard["copies"].to_numpy() > 1)
    match_lengths, _ = index.matching_statistics(
        symbols, words.offsets[duplicated + 1] + duplicated, words.counts[duplicated]
    )
    duplicated = duplicated[match_lengths >= window]
    match_lengths = match_lengths[match_lengths >= window]
    return {
        "name": pa.concat_arrays(
            [
                pa.nulls(len(run_passages), pa.binary()),
                _names(shard["text"].take(duplicated)),
            ]
        ),
        "doc": shard["doc"].take(np.append(run_passages, duplicated)),
        "origin": origins[np.append(run_passages, duplicated)],
        "start": np.append(
            starts[repeats[run_starts]] - words.offsets[run_passages],
            words.counts[duplicated] - match_lengths,
        ),
        "windows": np.append(run_lengths, match_lengths - window + 1),
    }


def _collect_repeats_by_doc(
    matches: DataFrame, places: DataFrame, windows: DataFrame
) -> DataFrame:
    """Join shard matches to the passage positions in ``places`` and collect them as ``repeats`` per document."""
    first_occurrence_runs = matches.filter("name is null").selectExpr(
        "doc", "origin + start as start", "windows"
    )
    copy_matches = matches.dropna(subset="name").withColumnsRenamed(
        {"doc": "first_doc", "start": "offset"}
    )
    parent_matches = look_up(
        windows.select("name", "whole", "shift"), copy_matches, ["name"], "inner"
    )
    parent_matches = parent_matches.drop("name").withColumnRenamed("whole", "name")
    passage_matches = copy_matches.withColumn("shift", F.lit(0)).unionByName(
        parent_matches
    )
    occurrences = look_up(
        places.withColumn("draw", F.xxhash64("doc")), passage_matches, ["name"], "inner"
    )
    later_copies = occurrences.filter("doc <> first_doc or start + shift <> origin")
    runs = first_occurrence_runs.union(
        later_copies.selectExpr("doc", "start + shift + offset", "windows")
    )
    return runs.groupBy("doc").agg(
        F.collect_list(F.struct("start", "windows")).alias("repeats")
    )


def _remove_repeats(texts: pa.Array, runs: pa.ListArray, window: int) -> Columns:
    words = split_words(texts)
    _, run_starts, run_ends = _flatten_runs(runs, words)
    is_removed = span_coverage_mask(run_starts, run_ends + window - 1, len(words))

    removed = np.flatnonzero(is_removed)
    span_offsets = np.flatnonzero(
        is_run_start(removed + words.owners[removed] - np.arange(len(removed)))
    )
    starts = removed[span_offsets]
    doc_indices = words.owners[starts]
    ends = starts + np.diff(span_offsets, append=len(removed))

    text_ends = words.source_offsets[1:] - 1
    next_word_starts = np.append(words.source_starts, len(words.source))[ends]
    byte_starts = words.source_starts[starts]
    byte_ends = np.minimum(next_word_starts, text_ends[doc_indices])
    # Removed spans never overlap the newlines between texts, so the sorted bounds alternate between keep and drop.
    bounds = np.sort(np.concatenate([byte_starts, byte_ends, text_ends, text_ends + 1]))
    keep_mask = np.repeat(np.arange(len(bounds)) % 2 == 0, np.diff(bounds, prepend=0))
    dropped_bytes = (
        group_sums(
            byte_ends - byte_starts,
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
        )
        + 1
    )
    doc_offsets = words.offsets[doc_indices]
    return {
        "text": binary_array(
            np.frombuffer(words.source, np.uint8)[keep_mask],
            words.source_offsets - sizes_to_offsets(dropped_bytes),
        ),
        "n_words": words.counts,
        "n_removed": group_sums(is_removed, words.offsets),
        "removed_spans": build_struct_lists(
            doc_indices, len(texts), start=starts - doc_offsets, end=ends - doc_offsets
        ),
    }


def drop_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 20,
    max_crowd: int = 500,
    shard_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_words``, ``n_removed`` and ``removed_spans``.

    ``n_words`` is the word count before removal, and ``removed_spans`` is in word offsets.

    A word and its trailing whitespace are removed if the word is in a sequence of ``window`` words that also starts
    earlier, either in a document with a smaller ID or in the same text. Matching uses the original input, not the
    partially deduplicated text. Different texts with the same ID are ordered by hash; rows with the same ID and text
    do not count as duplicates of each other. Null text becomes an empty string.

    ``max_crowd`` (the skew threshold, in distinct passages per anchor) and ``shard_bytes`` only control shard sizes
    and never affect the result.
    """
    if window < 1:
        raise SetupError("window must be at least 1")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)

    def find_repeats() -> DataFrame:
        candidates = materialize_result(
            spark, lambda: _find_candidate_runs(texts, window)
        )
        extracted = map_chunks(
            texts.join(candidates, "doc"),
            partial(_extract_passages, window=window),
            f"anchor long, {_PASSAGE}",
        )
        passages = materialize(extracted)
        sharded, windows = _assign_shards(
            materialize(_deduplicate_passages(passages, "anchor", "text")),
            window,
            max_crowd,
            shard_bytes,
        )
        matches = materialize(
            map_shards(sharded, partial(_search_shard, window=window), _REPORT)
        )
        return _collect_repeats_by_doc(
            matches, passages.select("name", "doc", "start"), windows
        )

    joined = join_by_doc_key(docs, materialize_result(spark, find_repeats))
    return restore_columns(
        joined,
        **build_text_udf_columns(
            joined, partial(_remove_repeats, window=window), _RESULT, "repeats"
        ),
    )
