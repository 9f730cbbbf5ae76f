"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling segments the tokens into entities of bounded length and single non-entity ("outside") tokens. Its score is
the sum of its entities' feature weights, plus a transition weight for each pair of adjacent entities; outside tokens
score zero. Dynamic programming over segments infers all entity boundaries and kinds jointly.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import span_coverage_mask, sizes_to_offsets
from tallyhouse.llm.optimizer import Adam
from tallyhouse.llm.pii.patterns import KINDS, Span
from tallyhouse.llm.pii.segments import (
    NUM_FEATURES,
    MAX_TOKENS,
    WHOLE_SPAN_FEATURES,
    Tokens,
)
from tallyhouse.llm.words import to_code_point_offsets

Example = tuple[str, Sequence[Span]]
Entity = tuple[int, int, int]

_TOKENS_PER_CHUNK = 2**13

# Softmax-margin cost (Gimpel and Smith, 2010), added during training to segments that overlap no labelled entity.
# The model learns to score them well below zero, so ordinary text avoids false positives and is pruned early.
_MARGIN = 7.0


@dataclass(frozen=True)
class SemiCRF:
    """A semi-CRF model. ``weights`` has one column per entity kind, with feature rows followed by transition rows."""

    weights: np.ndarray

    @property
    def transitions(self) -> np.ndarray:
        """Transition weights between adjacent entities, indexed by ``[previous kind, next kind]``."""
        return self.weights[NUM_FEATURES:]

    def score(
        self, tokens: Tokens, starts: np.ndarray, ends: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Score each segment for each entity kind. Segments must be sorted by start token."""
        low, high = starts[0], ends.max()
        cum_sum = np.cumsum(
            sum(self.weights.take(row[low:high], 0) for row in tokens.inner_features),
            0,
            np.float64,
        )
        inner_scores = cum_sum.take(ends - 1 - low, 0) - cum_sum.take(starts - low, 0)
        return inner_scores + sum(self.weights.take(row, 0) for row in features)

    @cached_property
    def _most_help(self) -> np.ndarray:
        """Upper bound on the score that incoming and outgoing transitions add to an entity of each kind."""
        return self.transitions.max(axis=0).clip(min=0) + self.transitions.max(
            axis=1
        ).clip(min=0)

    @cached_property
    def _headroom(self) -> np.ndarray:
        """Upper bound on the score from transitions and whole-span features, plus a tolerance for rounding error."""
        return (
            self._most_help
            + self.weights[WHOLE_SPAN_FEATURES].max(axis=1).sum(axis=0)
            + 0.1
        )

    def _promising(self, tokens: Tokens, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the segments that start in the chunk at ``offset`` and have a positive score upper bound.

        Apart from whole-span features, a score decomposes into a start term and an end term, so a sliding-window
        maximum is enough to bound all segments that start at a given token.
        """
        indices, inverse = tokens.surroundings(
            np.arange(offset, min(offset + _TOKENS_PER_CHUNK + MAX_TOKENS, len(tokens)))
        )
        features = (
            tokens.inner_features[:, indices],
            tokens.opening_features(indices),
            tokens.closing_features(indices + 1),
        )
        inner, opening, closing = (
            self.weights[rows].sum(axis=0).T.copy() for rows in features
        )
        cum_sum = np.cumsum(inner.astype(np.float64).take(inverse, 1), axis=1).astype(
            np.float32
        )
        start_scores = (opening + self._headroom[:, None]).take(inverse, 1) - cum_sum
        end_scores = closing.take(inverse, 1) + cum_sum

        max_end_scores = np.pad(
            end_scores, ((0, 0), (0, 2 * MAX_TOKENS)), constant_values=-np.inf
        )
        for shift in (
            1 << exponent for exponent in range((MAX_TOKENS - 1).bit_length())
        ):
            max_end_scores = np.maximum(
                max_end_scores[:, :-shift], max_end_scores[:, shift:]
            )
        upper_bounds = (start_scores + max_end_scores[:, : len(inverse)]).max(axis=0)
        starts, ends = tokens.candidates(
            offset + np.flatnonzero(upper_bounds[:_TOKENS_PER_CHUNK] > 0)
        )
        keep_mask = (
            start_scores.take(starts - offset, 1)
            + end_scores.take(ends - 1 - offset, 1)
        ).max(axis=0) > 0
        return starts[keep_mask], ends[keep_mask]

    def contenders(self, tokens: Tokens) -> Iterator[tuple[int, int, int, float]]:
        """Yield ``(start, end, kind, score)`` for entities that could be in the best labelling, ordered by start.

        Pruning is exact: any other entity scores no better than outside tokens, even with best-case transitions.
        """
        for offset in range(0, len(tokens), _TOKENS_PER_CHUNK):
            starts, ends = self._promising(tokens, offset)
            if len(starts):
                scores = self.score(
                    tokens, starts, ends, tokens.segment_features(starts, ends)
                )
                rows, kinds = np.nonzero(scores + self._most_help > 0)
                yield from zip(
                    *(
                        column.tolist()
                        for column in (
                            starts[rows],
                            ends[rows],
                            kinds,
                            scores[rows, kinds],
                        )
                    )
                )

    def decode(self, tokens: Tokens) -> list[Entity]:
        """Run Viterbi decoding and return ``(start, end, kind)`` for each entity in the best labelling.

        A path is a score and a linked list of entities. ``paths_by_end`` holds the best path for each end position
        and kind of the last entity, and ``outside_path`` holds the best path that ends in an outside token.
        """
        transitions = self.transitions.tolist()
        outside_path = (0.0, None)
        paths_by_end = defaultdict(dict)

        def best_path(*paths: tuple) -> tuple:
            return max(paths, key=lambda path: path[0])

        for start, end, kind, score in self.contenders(tokens):
            for prev_end in [pos for pos in paths_by_end if pos < start]:
                outside_path = best_path(
                    outside_path, *paths_by_end.pop(prev_end).values()
                )
            adjacent = [
                (total + transitions[prev][kind], node)
                for prev, (total, node) in paths_by_end[start].items()
            ]
            total, node = best_path(outside_path, *adjacent)
            path = total + score, ((start, end, kind), node)
            paths_by_end[end][kind] = best_path(paths_by_end[end].get(kind, path), path)

        entities, (_, node) = [], best_path(
            outside_path,
            *(path for paths in paths_by_end.values() for path in paths.values())
        )
        while node:
            entity, node = node
            entities.append(entity)
        return entities[::-1]

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the predicted entity spans for each text."""
        tokens = Tokens.of(texts)
        spans = [[] for _ in range(len(texts))]
        starts, ends, kinds = np.array(self.decode(tokens), np.int64).reshape(-1, 3).T
        for kind, text_idx, start, end in zip(
            *(
                column.tolist()
                for column in (kinds, *_locate_segments(tokens, starts, ends))
            )
        ):
            spans[text_idx].append(Span(KINDS[kind], start, end))
        return spans


def _locate_segments(
    tokens: Tokens, first_tokens: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's text index and its start and end code point offsets within that text."""
    text_indices = (
        np.searchsorted(
            tokens.source_offsets, tokens.starts[first_tokens], side="right"
        )
        - 1
    )
    byte_offsets = np.stack(
        [
            tokens.source_offsets[text_indices],
            tokens.starts[first_tokens],
            tokens.ends[ends - 1],
        ]
    )
    text_starts, starts, ends = to_code_point_offsets(tokens.source, byte_offsets)
    return text_indices, starts - text_starts, ends - text_starts


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute entity marginal probabilities and expected transition counts with the forward-backward algorithm.

    ``potentials`` are exponentiated scores indexed by ``[start token, length - 1, text, kind]``. State 0 is "outside".
    """
    seq_len, max_len, n_texts, n_kinds = potentials.shape
    exp_transitions = np.exp(np.vstack([np.zeros(n_kinds), transitions]))
    alpha = np.zeros((seq_len + max_len + 1, n_texts, n_kinds + 1))
    beta = np.ones((seq_len + max_len + 1, n_texts, n_kinds + 1))
    alpha[0, :, 0] = 1
    for pos in range(seq_len):
        alpha[pos + 1, :, 0] = alpha[pos].sum(axis=1)
        alpha[pos + 1 : pos + 1 + max_len, :, 1:] += (
            alpha[pos] @ exp_transitions * potentials[pos]
        )
    alpha /= alpha[seq_len].sum(axis=1, keepdims=True)

    marginals = np.empty_like(potentials)
    transition_counts = np.zeros_like(exp_transitions)
    for pos in reversed(range(seq_len)):
        segment_beta = potentials[pos] * beta[pos + 1 : pos + 1 + max_len, :, 1:]
        beta_by_kind = segment_beta.sum(axis=0)
        beta[pos] = beta[pos + 1, :, :1] + beta_by_kind @ exp_transitions.T
        marginals[pos] = alpha[pos] @ exp_transitions * segment_beta
        transition_counts += alpha[pos].T @ beta_by_kind * exp_transitions
    return marginals, transition_counts[1:]


class _Batch:
    """A mini-batch of training examples with their candidate segments and gold entities."""

    def __init__(self, examples: Sequence[Example]):
        self.tokens = Tokens.of(pa.array([text for text, _ in examples], pa.string()))
        self.firsts, self.ends = self.tokens.candidates()
        self.features = self.tokens.segment_features(self.firsts, self.ends).astype(
            np.int32
        )
        text_indices, starts, ends = _locate_segments(
            self.tokens, self.firsts, self.ends
        )
        positions = (
            self.firsts
            - np.searchsorted(self.tokens.starts, self.tokens.source_offsets)[
                text_indices
            ]
        )
        self.cells = positions, self.ends - self.firsts - 1, text_indices
        self.shape = (
            positions.max(initial=0) + MAX_TOKENS,
            MAX_TOKENS,
            len(examples),
            len(KINDS),
        )

        row_by_span = {
            span: row
            for row, span in enumerate(
                zip(text_indices.tolist(), starts.tolist(), ends.tolist())
            )
        }
        gold_spans = [
            (text_idx, *span)
            for text_idx, (_, spans) in enumerate(examples)
            for span in spans
        ]
        self.entities = sorted(
            (row_by_span[text_idx, start, end], KINDS.index(kind))
            for text_idx, kind, start, end in gold_spans
            if (text_idx, start, end) in row_by_span
        )
        gold_rows = [row for row, _ in self.entities]
        gold_cum_sum = sizes_to_offsets(
            span_coverage_mask(
                self.firsts[gold_rows], self.ends[gold_rows], len(self.tokens)
            )
        )
        self.is_harmless = gold_cum_sum[self.firsts] == gold_cum_sum[self.ends]

    def gradient(self, model: SemiCRF) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood: expected minus observed feature counts."""
        scores = model.score(self.tokens, self.firsts, self.ends, self.features)
        potentials = np.zeros(self.shape)
        potentials[self.cells] = np.exp(
            (scores + _MARGIN * self.is_harmless[:, None]).clip(-60, 60)
        )
        marginals, transition_grad = forward_backward(potentials, model.transitions)
        residuals = marginals[self.cells]
        for row, kind in self.entities:
            residuals[row, kind] -= 1
        for (row, kind), (next_row, next_kind) in zip(self.entities, self.entities[1:]):
            transition_grad[kind, next_kind] -= self.ends[row] == self.firsts[next_row]

        rows, kinds = np.nonzero(np.abs(residuals) > 1e-6)
        residuals = residuals[rows, kinds]
        deltas = np.zeros((len(self.tokens) + 1, len(KINDS)))
        np.add.at(deltas, (self.firsts[rows] + 1, kinds), residuals)
        np.add.at(deltas, (self.ends[rows], kinds), -residuals)
        segment_bins = self.features[:, rows] * len(KINDS) + kinds
        token_bins = self.tokens.inner_features[:, :, None] * len(KINDS) + np.arange(
            len(KINDS)
        )
        values = np.tile(residuals, len(segment_bins)), np.tile(
            np.cumsum(deltas[:-1], axis=0).ravel(), len(token_bins)
        )
        gradient = np.bincount(
            np.append(segment_bins, token_bins),
            np.concatenate(values),
            model.weights.size,
        )
        gradient[-transition_grad.size :] = transition_grad.ravel()
        return gradient.astype(np.float32).reshape(model.weights.shape)


def fit_semi_crf(
    examples: Sequence[Example],
    epochs: int = 3,
    batch_size: int = 50,
    learning_rate: float = 0.15,
) -> SemiCRF:
    """Train a semi-CRF by maximising the likelihood of the labelled spans in short texts.

    Spans that split a token, cross a line break or exceed ``MAX_TOKENS`` cannot be entities and are skipped.
    """
    # Initialise with slightly negative weights so that inputs unseen in training default to "no entity".
    model = SemiCRF(np.full((NUM_FEATURES + len(KINDS), len(KINDS)), -0.3, np.float32))
    optimizer = Adam(model.weights)
    batches = [
        batch
        for batch in map(_Batch, batched(examples, batch_size))
        if len(batch.firsts)
    ] * epochs
    for step, batch in enumerate(batches):
        optimizer.step(batch.gradient(model), learning_rate * (1 - step / len(batches)))
    return model
