"""Toxicity scoring with multiple-instance learning: sentence scores are learned from document-level labels.

A logistic model over words and stems scores each sentence. Sentence scores are combined with a noisy-OR, where the
*leak* is the probability that a document is toxic for an unobserved reason: P = 1 - (1 - leak) * product of (1 - p).
Training maximizes the likelihood of the document labels, which attributes toxicity to individual sentences while
the leak absorbs label noise.

Each p is relative to a baseline sentence with no known features, so length alone cannot make a document toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    binary_buffers,
    sizes_to_offsets,
    is_run_start,
    mix64,
    build_struct_lists,
)
from tallyhouse.llm.documents import select_keyed_texts
from tallyhouse.llm.optimizer import Adam
from tallyhouse.llm.storage import working_space
from tallyhouse.llm.tasks import Columns, iter_chunk_slices, build_text_udf_columns
from tallyhouse.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    to_code_point_offsets,
    split_words,
)
from tallyhouse.operators.cleaning import require_columns
from tallyhouse.runtime.scratch import materialize

_IS_SENTENCE_END = bytes(chr(byte) in ".!?\n" for byte in range(256))
_SCORE_SCHEMA = "score double, predicted int, offending array<struct<start: long, end: long, score: double>>"

# Order of the p-norm that pools a sentence's distinct word scores, so weak words add little even in long sentences.
POOLING = 4

# Byte prefixes of these lengths approximate word stems, so that learned weights generalize to unseen inflections.
_STEM_LENGTHS = (4, 5, 6, 7)

# Gaussian prior on the bias and leak log-odds: nearly all sentences are non-toxic and nearly all labels are correct.
# It prevents the model from attributing every toxic document to the leak when the sample is small.
_PRIOR_ODDS = np.array([-7.0, -5.0])
_PRIOR_PRECISION = np.array([5.0, 0.3])


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample limits for training.

    max_documents, max_bytes: limits on the pseudo-random sample of labeled documents, which is fitted on the driver
    sparsity: L1 penalty, which selects features and prevents rare words from overfitting to label noise
    dropout: initial fraction of sentences masked, so one toxic sentence does not explain away the rest of its document
    """

    max_documents: int = 20_000
    max_bytes: int = 32 * 2**20
    max_features: int = 5_000
    sparsity: float = 0.5
    dropout: float = 0.6
    steps: int = 400
    rate: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, the log-odds of a featureless sentence (bias) and the leak log-odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def _hash_features(words: Words) -> np.ndarray:
    """Return one row per distinct word: its hash, then one hash per stem length (zero if the word is too short)."""
    data, offsets = binary_buffers(words.vocabulary)
    stem = np.zeros(len(offsets) - 1, np.int64)
    columns = [words.vocabulary_hashes()]
    for length in range(1, max(_STEM_LENGTHS) + 1):
        stem = stem << 8 | data.take(offsets[:-1] + length - 1, mode="clip")
        if length in _STEM_LENGTHS:
            columns.append(mix64(stem) * (np.diff(offsets) > length))
    return np.stack(columns, axis=1)


@dataclass(frozen=True)
class _Sentences:
    """Sentence boundaries for a batch of texts. Sentence i spans words ``offsets[i]:offsets[i + 1]``."""

    words: Words
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        words = split_words(texts, LETTERS_AND_DIGITS, lower=True)
        terminators = np.flatnonzero(
            np.frombuffer(words.source.translate(_IS_SENTENCE_END), bool)
        )
        offsets = np.append(0, np.searchsorted(words.source_starts, terminators))
        return cls(words, offsets[is_run_start(offsets)])

    @property
    def owners(self) -> np.ndarray:
        return self.words.owners[self.offsets[:-1]]

    def evidence(self, feature_hashes: np.ndarray) -> tuple[np.ndarray, "Evidence"]:
        """Return the indices of the sentences that contain any of ``feature_hashes``, and their feature matches."""
        features = _hash_features(self.words)
        feature_ids = (
            pc.index_in(features.ravel(), pa.array(feature_hashes))
            .fill_null(-1)
            .to_numpy()
            .reshape(features.shape)
        )
        has_feature = (feature_ids >= 0).any(axis=1)
        positions = np.flatnonzero(has_feature[self.words.codes])
        feature_ids = feature_ids[has_feature]
        sentence_ids = np.searchsorted(self.offsets, positions, side="right") - 1
        pairs = np.sort(
            sentence_ids << 32
            | (np.cumsum(has_feature) - 1)[self.words.codes[positions]]
        )
        sentence_ids, word_ids = np.divmod(pairs[is_run_start(pairs)], 2**32)
        matched_ids = sentence_ids[is_run_start(sentence_ids)]
        dense_ids = np.cumsum(is_run_start(sentence_ids)) - 1
        return matched_ids, Evidence(
            feature_ids, word_ids, dense_ids, self.owners[matched_ids]
        )


class Evidence(NamedTuple):
    """Sparse representation of the words that match a known feature in a batch of texts.

    features: one row per distinct matched word, holding its indices into the known features (-1 if unknown)
    spellings, sentences: for each distinct (word, sentence) pair, the row in ``features`` and the index among the
        matched sentences
    owners: document index of each matched sentence
    """

    features: np.ndarray
    spellings: np.ndarray
    sentences: np.ndarray
    owners: np.ndarray

    def pool(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the score of each (word, sentence) pair and the pooled score of each sentence."""
        word_scores = np.append(weights, 0)[self.features].sum(axis=1)
        pooled = np.bincount(
            self.sentences, (word_scores**POOLING)[self.spellings], len(self.owners)
        ) ** (1 / POOLING)
        return word_scores[self.spellings], pooled


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _softplus(logits: np.ndarray) -> np.ndarray:
    """Return -log(1 - p) for p = sigmoid(logits), which turns the noisy-OR into a sum."""
    return np.logaddexp(0, logits)


def _select_toxic_features(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and z-scores of the features that are overrepresented in toxic documents."""

    def iter_doc_freqs(subset: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each chunk, yield the features of each distinct word and that word's document frequency."""
        for chunk in iter_chunk_slices(subset):
            words = split_words(subset[chunk], LETTERS_AND_DIGITS, lower=True)
            pairs = np.sort(words.owners << 32 | words.codes)
            features = _hash_features(words)
            doc_freqs = np.bincount(pairs[is_run_start(pairs)] & 0xFFFFFFFF)
            yield features[features > 0], doc_freqs[np.nonzero(features)[0]]

    def count_features(subset: pa.Array) -> np.ndarray:
        total = np.zeros(len(hashes) + 1)
        for features, doc_freqs in iter_doc_freqs(subset):
            total += np.bincount(
                pc.index_in(features, hashes).fill_null(len(hashes)),
                doc_freqs,
                len(total),
            )
        return total[:-1]

    toxic = texts.filter(is_toxic)
    non_toxic = texts.filter(~is_toxic)
    hashes = (
        pa.chunked_array(
            [features for features, _ in iter_doc_freqs(toxic)], pa.uint64()
        )
        .unique()
        .sort()
    )
    toxic_counts = count_features(toxic)
    total_counts = toxic_counts + count_features(non_toxic)

    base_rate = (toxic.nbytes + 1) / (toxic.nbytes + non_toxic.nbytes + 2)
    z_scores = (toxic_counts - base_rate * total_counts) / np.sqrt(
        total_counts * base_rate * (1 - base_rate) + 1
    )
    return hashes.to_numpy()[z_scores > 1.5], z_scores[z_scores > 1.5]


def extract_evidence(texts: pa.Array, feature_hashes: np.ndarray) -> Evidence:
    """Extract feature matches from ``texts`` in chunks and concatenate the results."""
    empty = np.empty(0, np.int64)
    parts = [(empty.reshape(0, len(_STEM_LENGTHS) + 1), empty, empty, empty)]
    n_words = 0
    n_sentences = 0
    for chunk in iter_chunk_slices(texts):
        _, part = _Sentences.of(texts[chunk]).evidence(feature_hashes)
        parts.append(
            (
                part.features,
                part.spellings + n_words,
                part.sentences + n_sentences,
                part.owners + chunk.start,
            )
        )
        n_words = n_words + len(part.features)
        n_sentences = n_sentences + len(part.owners)
    return Evidence(*map(np.concatenate, zip(*parts)))


def compute_loss_gradient(
    parameters: np.ndarray,
    evidence: Evidence,
    is_toxic: np.ndarray,
    keep_mask: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood gradient for the weights, bias and leak, over sentences in ``keep_mask``."""
    (features, word_ids, sentence_ids, doc_indices), (bias, leak) = (
        evidence,
        parameters[-2:],
    )
    word_scores, pooled = evidence.pool(parameters[:-2])
    logits = bias + pooled * keep_mask
    hazards = _softplus(leak) + np.bincount(
        doc_indices, _softplus(logits) - _softplus(bias), len(is_toxic)
    )
    grad_hazard = np.where(is_toxic, -1 / np.expm1(hazards.clip(1e-9, 50)), 1)
    grad_logit = grad_hazard[doc_indices] * _sigmoid(logits)

    grad_score = (grad_logit * keep_mask)[sentence_ids] * (
        word_scores / pooled.clip(min=1e-12)[sentence_ids]
    ) ** (POOLING - 1)
    grad_word = np.repeat(
        np.bincount(word_ids, grad_score, len(features)), features.shape[1]
    )
    grad_weight = np.bincount(features.ravel() + 1, grad_word, len(parameters) - 1)[1:]
    grad_bias = grad_logit.sum() - grad_hazard[doc_indices].sum() * _sigmoid(bias)
    return np.append(grad_weight, [grad_bias, grad_hazard.sum() * _sigmoid(leak)])


def fit_noisy_or(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the sentence model to document labels by projected gradient descent, keeping the weights non-negative."""
    feature_hashes, z_scores = _select_toxic_features(texts, is_toxic)
    evidence = extract_evidence(texts, feature_hashes)
    parameters = np.append(z_scores.clip(max=-_PRIOR_ODDS[0]), _PRIOR_ODDS)
    weights = parameters[:-2]
    optimizer = Adam(parameters)
    rng = np.random.default_rng(0)
    for step in range(config.steps):
        decay = 1 - step / config.steps
        keep_mask = rng.random(len(evidence.owners)) >= config.dropout * decay
        grad_prior = _PRIOR_PRECISION * (parameters[-2:] - _PRIOR_ODDS)
        grad_penalty = np.append(
            np.full(len(feature_hashes), config.sparsity), grad_prior
        )
        optimizer.step(
            compute_loss_gradient(parameters, evidence, is_toxic, keep_mask)
            + grad_penalty,
            config.rate * decay,
        )
        weights.clip(min=0, out=weights)
    return ToxicityModel(
        feature_hashes[weights > 0], weights[weights > 0], *parameters[-2:]
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Labels with a null ID or value are ignored, and conflicting labels resolve to 1. Features come from the text only.
    If there are no positive labels, the model gives every text a low score.
    """
    require_columns(labels, ("doc_id", "toxic"), "the table of labels")
    labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    labels = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs, "doc_id", "left_semi")
    )
    sampled_labels = labels.orderBy(F.xxhash64("doc_id")).limit(config.max_documents)
    texts = select_keyed_texts(docs).select(
        "doc.doc_id", F.xxhash64("doc").alias("draw"), "text"
    )

    with working_space(docs.sparkSession):
        # Broadcast the labels to avoid shuffling the corpus. The limit above bounds the broadcast size.
        labeled = texts.join(F.broadcast(sampled_labels), "doc_id").filter(
            F.octet_length("text") <= config.max_bytes
        )
        labeled = materialize(
            labeled.dropDuplicates(["draw"]).withColumn("bytes", F.octet_length("text"))
        )
        sizes = (
            labeled.select("draw", "bytes")
            .orderBy("draw")
            .limit(config.max_documents)
            .toArrow()
        )
        keys_in_budget = sizes["draw"].filter(
            sizes_to_offsets(sizes["bytes"].to_numpy())[1:] <= config.max_bytes
        )
        cutoff = keys_in_budget[-1].as_py() if len(keys_in_budget) else None
        sample = (
            labeled.filter(F.col("draw") <= F.lit(cutoff)).toArrow().sort_by("draw")
        )
    return fit_noisy_or(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config
    )


def _score(texts: pa.Array, model: ToxicityModel, threshold: float) -> Columns:
    sentences = _Sentences.of(texts)
    words = sentences.words
    doc_indices = sentences.owners
    matched_ids, evidence = sentences.evidence(model.features)
    logits = model.bias + np.bincount(
        matched_ids, evidence.pool(model.weights)[1], len(doc_indices)
    )
    hazards = _softplus(logits) - _softplus(model.bias)
    scores = -np.expm1(
        -_softplus(model.leak) - np.bincount(doc_indices, hazards, len(texts))
    )

    max_logits = np.full(len(texts), -np.inf)
    np.maximum.at(max_logits, doc_indices, logits)
    probs = -np.expm1(-hazards)
    flagged = np.flatnonzero(
        (probs >= threshold)
        | (scores[doc_indices] >= threshold) & (logits == max_logits[doc_indices])
    )
    first_words = sentences.offsets[flagged]
    last_words = sentences.offsets[flagged + 1] - 1
    ends = (
        words.source_starts[last_words]
        + words.spaced_offsets[last_words + 1]
        - words.spaced_offsets[last_words]
        - 1
    )
    byte_offsets = np.stack(
        [
            words.source_offsets[doc_indices[flagged]],
            words.source_starts[first_words],
            ends,
        ]
    )
    doc_starts, starts, ends = to_code_point_offsets(words.source, byte_offsets)
    spans = {
        "start": starts - doc_starts,
        "end": ends - doc_starts,
        "score": probs[flagged],
    }
    return {
        "score": scores,
        "predicted": (scores >= threshold).astype(np.int32),
        "offending": build_struct_lists(doc_indices[flagged], len(texts), **spans),
    }


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``offending`` sentence spans.

    Sentences have no length limit and end at a period, question mark, exclamation mark or newline. ``offending``
    lists the code point ranges of the sentences that reach the threshold. If a document reaches it only in aggregate,
    its highest-scoring sentence is listed. Null or empty text has no sentences, so its score is the leak probability.
    """
    return docs.withColumns(
        build_text_udf_columns(
            docs, partial(_score, model=model, threshold=threshold), _SCORE_SCHEMA
        )
    )
