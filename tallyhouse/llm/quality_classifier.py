"""Supervised document quality classification using gradient-boosted trees over document-level features.

The features are language-agnostic: they describe character distribution, word and line structure, and repetition.
Spark computes them, and only the features of a bounded sample are collected to the driver for training.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import binary_array, group_sums, is_run_start, rolling_hashes
from tallyhouse.llm.boosted_trees import BoostingParams, Forest, fit_forest
from tallyhouse.llm.documents import select_keyed_texts
from tallyhouse.llm.storage import working_space
from tallyhouse.llm.tasks import Columns, build_text_udf_columns
from tallyhouse.llm.words import WHITE_SPACE, Words, split_words
from tallyhouse.operators.cleaning import require_columns
from tallyhouse.runtime.scratch import materialize

_SENTENCE_ENDS = b".!?"
_PROSE_MARKS = b",;:'\"()-"
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": WHITE_SPACE.encode(),
    "sentence_end_share": _SENTENCE_ENDS,
    "prose_mark_share": _PROSE_MARKS,
    "symbol_share": string.punctuation.encode().translate(
        None, _SENTENCE_ENDS + _PROSE_MARKS
    ),
    "non_ascii_share": bytes(range(128, 256)),
}
_PHRASE_WIDTHS = {"repeated_pair_share": 2, "repeated_phrase_share": 5}

# Function words are short in most languages, so word length is a proxy for a stop word list.
_SHORT_WORD, _LONG_WORD = 3, 25

STATISTICS = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "word_count",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    *_PHRASE_WIDTHS,
    "mean_line_words",
    "finished_line_share",
    "repeated_line_share",
)
_STATISTICS_SCHEMA = ", ".join(f"{name} double" for name in STATISTICS)

# Use smaller chunks than the default because each text in a chunk needs a 256-bin byte histogram.
_CHUNK_BYTES = 2**18


def _safe_ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _count_items_per_text(
    text_indices: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, item) pair. Items must fit in 40 bits."""
    keys = np.sort(text_indices << 40 | items)
    run_starts = np.flatnonzero(is_run_start(keys))
    return keys[run_starts] >> 40, np.diff(run_starts, append=len(keys))


def _duplicate_fraction(
    text_indices: np.ndarray, items: np.ndarray, texts: int
) -> np.ndarray:
    item_texts, counts = _count_items_per_text(text_indices, items)
    return _safe_ratio(
        np.bincount(item_texts, counts - 1, texts),
        np.bincount(item_texts, counts, texts),
    )


def _byte_features(words: Words) -> Columns:
    sizes = np.diff(words.source_offsets)
    bins = np.repeat(np.arange(len(sizes)) * 256, sizes)
    bins += np.frombuffer(words.source, np.uint8)
    counts = np.bincount(bins, minlength=256 * len(sizes)).reshape(-1, 256)
    counts[:, ord("\n")] -= 1
    freqs = _safe_ratio(counts, sizes[:, None] - 1)
    entropy = -(freqs * np.log2(freqs, out=np.zeros_like(freqs), where=freqs > 0)).sum(
        axis=1
    )
    class_freqs = {
        name: freqs[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    return class_freqs | {"byte_entropy": entropy}


def _word_features(words: Words) -> Columns:
    def mean_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            group_sums(vocab_values[words.codes], words.offsets), words.counts
        )

    lengths = pc.utf8_length(words.vocabulary).to_numpy() - 1
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    text_indices, counts = _count_items_per_text(words.owners, words.codes)
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_counts, text_indices, counts)
    return {
        "word_count": words.counts.astype(np.float64),
        "mean_word_length": mean_per_text(lengths),
        "short_word_share": mean_per_text(has_letter & (lengths <= _SHORT_WORD)),
        "long_word_share": mean_per_text(lengths >= _LONG_WORD),
        "letterless_word_share": mean_per_text(~has_letter),
        "distinct_word_share": _safe_ratio(
            np.bincount(text_indices, minlength=len(words.counts)), words.counts
        ),
        "top_word_share": _safe_ratio(top_word_counts, words.counts),
    }


def _phrase_features(words: Words) -> Columns:
    features = {}
    for name, width in _PHRASE_WIDTHS.items():
        ngram_hashes = (rolling_hashes(words.hashes(), width) >> np.uint64(24)).view(
            np.int64
        )
        text_indices = words.owners[: len(ngram_hashes)]
        is_same_text = text_indices == words.owners[width - 1 :]
        features[name] = _duplicate_fraction(
            text_indices[is_same_text], ngram_hashes[is_same_text], len(words.counts)
        )
    return features


def _line_features(words: Words) -> Columns:
    newline_offsets = np.flatnonzero(np.frombuffer(words.source, np.uint8) == ord("\n"))
    bounds = np.append(0, np.searchsorted(words.source_starts, newline_offsets))
    bounds = bounds[is_run_start(bounds)]
    text_indices = words.owners[bounds[:-1]]
    line_offsets = words.spaced_offsets[bounds]
    n_texts = len(words.counts)
    line_counts = np.bincount(text_indices, minlength=n_texts)
    ends_sentence = np.isin(
        np.frombuffer(words.spaced, np.uint8)[line_offsets[1:] - 2],
        list(_SENTENCE_ENDS),
    )
    line_codes = (
        binary_array(words.spaced, line_offsets).dictionary_encode().indices.to_numpy()
    )
    return {
        "mean_line_words": _safe_ratio(words.counts, line_counts),
        "finished_line_share": _safe_ratio(
            np.bincount(text_indices, ends_sentence, n_texts), line_counts
        ),
        "repeated_line_share": _duplicate_fraction(text_indices, line_codes, n_texts),
    }


def measure(texts: pa.Array) -> Columns:
    """Compute the ``STATISTICS`` for each text. Blank lines are not counted; ratios with a zero denominator are 0."""
    words = split_words(texts, lower=True)
    return {
        **_byte_features(words),
        **_word_features(words),
        **_phrase_features(words),
        **_line_features(words),
    }


def _to_feature_matrix(statistics: Columns | pa.Table) -> np.ndarray:
    return np.stack([np.asarray(statistics[name]) for name in STATISTICS], axis=1)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a column for each feature in ``STATISTICS``. All features are zero for null or empty text."""
    return docs.withColumns(
        build_text_udf_columns(
            docs, measure, _STATISTICS_SCHEMA, max_bytes=_CHUNK_BYTES
        )
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    boosting: BoostingParams = BoostingParams(),
    *,
    max_documents: int = 50_000,
) -> Forest:
    """Train on a pseudo-random sample of at most ``max_documents`` rows whose ``doc_id`` has a ``quality`` label.

    Features come from the text only. Labels with a null id or value are ignored, conflicting labels are averaged, and
    rows are deduplicated by id and text. With no labels, the model scores every text 0.5.
    """
    require_columns(labels, ("doc_id", "quality"), "the table of labels")
    labels = labels.select(
        F.col("doc_id").cast("long"), F.col("quality").cast("boolean").cast("int")
    ).dropna()
    texts = select_keyed_texts(docs).select(
        "doc.doc_id", F.xxhash64("doc").alias("draw"), "text"
    )
    labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    matched_labels = labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    # Broadcast the labels to avoid shuffling the corpus; the limit bounds the broadcast size.
    sampled_labels = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    with working_space(docs.sparkSession):
        features_df = materialize(
            with_statistics(texts.join(sampled_labels, "doc_id")).drop("text")
        )
        sample = (
            features_df.distinct()
            .orderBy("draw")
            .limit(max_documents)
            .toArrow()
            .sort_by("draw")
        )
    return fit_forest(
        _to_feature_matrix(sample), sample["quality"].to_numpy(), boosting
    )


def _score(texts: pa.Array, model: Forest, threshold: float) -> Columns:
    scores = model.predict(_to_feature_matrix(measure(texts)))
    return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}


def with_quality_score(
    docs: DataFrame, model: Forest, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when ``score >= threshold``.

    Does not shuffle. Null text is scored as empty text, and identical texts get identical scores.
    """
    scorer = partial(_score, model=model, threshold=threshold)
    return docs.withColumns(
        build_text_udf_columns(
            docs, scorer, "score double, predicted int", max_bytes=_CHUNK_BYTES
        )
    )
