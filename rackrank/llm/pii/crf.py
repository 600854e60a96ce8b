"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling segments a token sequence into entities of bounded length and single "other" tokens. Its score
is the sum of the entities' feature weights and the transition weights between adjacent labels.
Dynamic programming over (end, length, label) jointly finds the best entity boundaries and kinds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from rackrank.llm.pii.features import (
    FEATURE_BITS,
    MAX_ENTITY_TOKENS,
    Segments,
    find_candidate_segments,
)
from rackrank.llm.pii.patterns import KINDS, Span

LABELS = ("other", *KINDS)
OTHER = 0
IMPOSSIBLE_SCORE = -1e4
BATCH_SEQUENCES = 24
LEARNING_RATE = 0.4
ADAGRAD_EPSILON = 0.05

# A training example: a sequence's token traits and its entity spans in token offsets.
Example = tuple[np.ndarray, Sequence[Span]]


@dataclass
class SemiMarkovCRF:
    """A fixed-size CRF (about 4 MB). `weights` is indexed by [feature, kind], `transitions` by [label, next label]."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example], epochs: int, seed: int) -> SemiMarkovCRF:
        """Train a model by maximizing the conditional likelihood of the examples' labels with AdaGrad."""
        model = cls(
            np.zeros((1 << FEATURE_BITS, len(KINDS)), np.float32),
            np.zeros((len(LABELS),) * 2, np.float32),
        )
        weight_grad_sq_sum = np.zeros_like(model.weights)
        transition_grad_sq_sum = np.zeros_like(model.transitions)
        batches = list(
            batched(
                sorted(examples, key=lambda example: len(example[0])), BATCH_SEQUENCES
            )
        )
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            for batch_index in rng.permutation(len(batches)):
                features, weight_grad, transition_grad = model.gradient(
                    batches[batch_index]
                )
                weight_grad_sq_sum[features] += weight_grad**2
                transition_grad_sq_sum += transition_grad**2
                model.weights[features] += _adagrad_step(
                    weight_grad, weight_grad_sq_sum[features]
                )
                model.transitions += _adagrad_step(
                    transition_grad, transition_grad_sq_sum
                )
        return model

    def decode(self, sequences: Sequence[np.ndarray]) -> list[list[Span]]:
        """Viterbi-decode each sequence into ordered entity spans. Ties prefer "other", then the shorter segment."""
        scores = self.score(find_candidate_segments(sequences))
        start_scores, end_scores = self._forward(scores, np.max)
        entities: list[list[Span]] = [[] for _ in sequences]
        ends = np.full(len(sequences), len(scores) - 1)
        labels = np.full(len(sequences), OTHER)
        for last in reversed(range(len(scores))):
            rows = np.flatnonzero(ends == last)
            label = labels[rows]
            first = last - (
                _get_segment_start_scores(start_scores, last)[:, label, rows]
                + scores[last][:, label, rows]
            ).argmax(axis=0)
            for i in np.flatnonzero(label):
                entities[rows[i]].append(
                    Span(LABELS[label[i]], int(first[i]), last + 1)
                )
            ends[rows] = first - 1
            labels[rows] = (
                end_scores[first - 1, :, rows] + self.transitions.T[label]
            ).argmax(axis=1)
        return [spans[::-1] for spans in entities]

    def score(self, segments: Segments) -> np.ndarray:
        """Return segment scores indexed by [last token, length - 1, label, sequence]."""
        num_sequences, num_tokens = segments.shape
        scores = np.full(
            (num_tokens, MAX_ENTITY_TOKENS, len(LABELS), num_sequences),
            IMPOSSIBLE_SCORE,
            self.weights.dtype,
        )
        scores[:, 0, OTHER] = 0
        entity_scores = sum(
            self.weights.take(features, axis=0) for features in segments.features
        )
        scores[segments.last, segments.length - 1, 1:, segments.sequence] = (
            entity_scores
        )
        return scores

    def gradient(
        self, examples: Sequence[Example]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse log-likelihood gradient as (feature ids, their weight gradients, transition gradients)."""
        segments = find_candidate_segments([traits for traits, _ in examples])
        marginals, transition_grad = self._expectations(self.score(segments))
        residuals = -marginals
        transition_grad = -transition_grad
        for row, (_, spans) in enumerate(examples):
            path, previous_end = [OTHER], 0
            for kind, start, end in spans:
                residuals[end - 1, end - start - 1, LABELS.index(kind), row] += 1
                path += [OTHER] * (start - previous_end) + [LABELS.index(kind)]
                previous_end = end
            path += [OTHER] * (len(residuals) - previous_end)
            np.add.at(transition_grad, (path[:-1], path[1:]), 1)
        segment_grad = residuals[
            segments.last, segments.length - 1, 1:, segments.sequence
        ]
        is_significant = np.abs(segment_grad).max(axis=1) > 1e-5
        features, inverse_indices = np.unique(
            segments.features[:, is_significant], return_inverse=True
        )
        weight_grad = np.zeros((len(features), len(KINDS)), self.weights.dtype)
        np.add.at(
            weight_grad,
            inverse_indices.ravel(),
            np.tile(segment_grad[is_significant], (len(segments.features), 1)),
        )
        return features, weight_grad, transition_grad

    def _forward(
        self, scores: np.ndarray, reduce_fn: Callable[..., np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute forward scores (max or log-sum-exp over paths) for starting and ending each label at each token."""
        start_scores = np.full(
            (len(scores) + MAX_ENTITY_TOKENS, *scores.shape[2:]),
            IMPOSSIBLE_SCORE,
            scores.dtype,
        )
        start_scores[MAX_ENTITY_TOKENS - 1] = self.transitions[OTHER, :, None]
        end_scores = np.empty_like(scores[:, 0])
        for last, segment_scores in enumerate(scores):
            end_scores[last] = reduce_fn(
                _get_segment_start_scores(start_scores, last) + segment_scores, axis=0
            )
            start_scores[last + MAX_ENTITY_TOKENS] = reduce_fn(
                end_scores[last][:, None] + self.transitions[..., None], axis=0
            )
        return start_scores, end_scores

    def _expectations(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each segment's marginal probability and each transition's expected count."""
        start_scores, end_scores = self._forward(scores, _log_sum_exp)
        marginals = np.empty_like(scores)
        transition_counts = np.zeros_like(self.transitions)
        start_probs = np.zeros_like(start_scores)
        end_probs = np.zeros_like(end_scores[0])
        end_probs[OTHER] = 1
        for last in reversed(range(len(scores))):
            marginals[last] = (
                np.exp(
                    _get_segment_start_scores(start_scores, last)
                    + scores[last]
                    - end_scores[last]
                )
                * end_probs
            )
            _get_segment_start_scores(start_probs, last)[:] += marginals[last]
            padded_index = last + MAX_ENTITY_TOKENS - 1
            if last:
                transition_probs = (
                    np.exp(
                        end_scores[last - 1][:, None]
                        + self.transitions[..., None]
                        - start_scores[padded_index]
                    )
                    * start_probs[padded_index]
                )
                transition_counts += transition_probs.sum(axis=2)
                end_probs = transition_probs.sum(axis=1)
        transition_counts[OTHER] += start_probs[MAX_ENTITY_TOKENS - 1].sum(axis=1)
        return marginals, transition_counts


def _get_segment_start_scores(start_scores: np.ndarray, last: int) -> np.ndarray:
    """Return a view of the start scores of the segments that end at token `last`, shortest segment first."""
    return start_scores[last : last + MAX_ENTITY_TOKENS][::-1]


def _log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return max_values.squeeze(axis) + np.log(np.exp(values - max_values).sum(axis=axis))


def _adagrad_step(gradient: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
    return LEARNING_RATE * gradient / (np.sqrt(grad_sq_sum) + ADAGRAD_EPSILON)
