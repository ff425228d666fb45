"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A passage is split into segments. Each non-entity token is a single-token segment, and each entity is one segment of
bounded length, scored with span-level features. Dynamic programming over all segmentations selects boundaries and
labels jointly. Passages are concatenated into flat arrays and processed as a batch, one token position per step.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

MAX_SEGMENT_TOKENS = 16
N_FEATURES = 1 << 16

OUTSIDE = 0
LOG_ZERO = -1e30
EXTENTS = np.arange(MAX_SEGMENT_TOKENS)


@dataclass(frozen=True)
class Lattice:
    """Passage token offsets (``bounds``) and each candidate span's ``first`` token, ``last`` token and ``features``."""

    bounds: np.ndarray
    first: np.ndarray
    last: np.ndarray
    features: np.ndarray

    def steps(self) -> list[np.ndarray]:
        """Return token indices grouped by position: the first token of every passage, then the second, and so on."""
        lengths = np.diff(self.bounds)
        return [
            self.bounds[:-1][lengths > step] + step
            for step in range(lengths.max(initial=0))
        ]


@dataclass(frozen=True)
class Example:
    """A training example: a lattice with the indices (``candidates``) and ``labels`` of its gold entities."""

    lattice: Lattice
    candidates: np.ndarray
    labels: np.ndarray


def _log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis, keepdims=True)
    return np.log(np.exp(values - max_values).sum(axis)) + max_values.squeeze(axis)


@dataclass
class SemiCRF:
    """A semi-CRF with ``weights`` indexed by (feature, label) and ``transitions`` by (previous label, label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def segment_scores(self, lattice: Lattice) -> np.ndarray:
        """Return segment scores indexed by (last token, segment length - 1, label)."""
        scores = np.full(
            (lattice.bounds[-1], MAX_SEGMENT_TOKENS, len(self.transitions)), LOG_ZERO
        )
        scores[lattice.last, lattice.last - lattice.first, 1:] = sum(
            self.weights[f, 1:] for f in lattice.features.T
        )
        scores[:, 0, OUTSIDE] = 0
        return scores

    def _forward(
        self, lattice: Lattice, scores: np.ndarray, reduce_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward scores for beginning and for ending a segment at each (token, label)."""
        begin = np.tile(self.transitions[OUTSIDE], (len(scores), 1))
        end = np.zeros_like(begin)
        for step, tokens in enumerate(lattice.steps()):
            if step:
                begin[tokens] = reduce_fn(
                    end[tokens - 1, :, None] + self.transitions, axis=1
                )
            end[tokens] = reduce_fn(
                begin.take(tokens[:, None] - EXTENTS, axis=0, mode="clip")
                + scores[tokens],
                axis=1,
            )
        return begin, end

    def decode(self, lattice: Lattice) -> Iterator[tuple[int, int, int]]:
        """Yield (first token, last token, label) for every entity in each passage's Viterbi segmentation."""
        scores = self.segment_scores(lattice)
        begin, end = self._forward(lattice, scores, np.max)
        for start, stop in zip(lattice.bounds, lattice.bounds[1:]):
            last, transition_scores = stop - 1, 0.0
            while last >= start:
                label = (end[last] + transition_scores).argmax()
                first = last
                if label != OUTSIDE:
                    first -= (
                        begin[np.maximum(last - EXTENTS, 0), label]
                        + scores[last, :, label]
                    ).argmax()
                    yield first, last, label
                last = first - 1
                transition_scores = self.transitions[:, label]

    def gradient(self, example: Example) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for weights and transitions: expected minus observed counts."""
        lattice = example.lattice
        scores = self.segment_scores(lattice)
        begin, end = self._forward(lattice, scores, _log_sum_exp)
        last_tokens = lattice.bounds[1:] - 1
        end_probs = np.zeros_like(end)
        transition_grad = np.zeros_like(self.transitions)
        end_probs[last_tokens] = np.exp(
            end[last_tokens] - _log_sum_exp(end[last_tokens], axis=1)[:, None]
        )
        marginals = np.zeros((len(scores) + MAX_SEGMENT_TOKENS, *scores.shape[1:]))
        for step, tokens in reversed(list(enumerate(lattice.steps()))):
            path_scores = (
                begin.take(tokens[:, None] - EXTENTS, axis=0, mode="clip")
                + scores[tokens]
            )
            marginals[tokens] = end_probs[tokens, None] * np.exp(
                path_scores - end[tokens, None]
            )
            begin_probs = marginals[tokens[:, None] + EXTENTS, EXTENTS].sum(axis=1)
            if step:
                pair_probs = begin_probs[:, None] * np.exp(
                    end[tokens - 1, :, None] + self.transitions - begin[tokens, None]
                )
                end_probs[tokens - 1] = pair_probs.sum(axis=2)
                transition_grad += pair_probs.sum(axis=0)
            else:
                transition_grad[OUTSIDE] += begin_probs.sum(axis=0)

        errors = marginals[lattice.last, lattice.last - lattice.first]
        errors[example.candidates, example.labels] -= 1
        errors[:, OUTSIDE] = 0
        features = lattice.features.ravel()
        features_per_span = lattice.features.shape[1]
        weight_grads = [
            np.bincount(features, error.repeat(features_per_span), len(self.weights))
            for error in errors.T
        ]
        np.subtract.at(transition_grad, _gold_transitions(example), 1)
        return np.stack(weight_grads, axis=1), transition_grad

    @classmethod
    def fit(
        cls,
        batches: Sequence[Example],
        n_labels: int,
        epochs: int,
        learning_rate: float = 0.5,
    ) -> "SemiCRF":
        """Maximise the conditional likelihood with AdaGrad, taking one step per batch."""
        model = cls(np.zeros((N_FEATURES, n_labels)), np.zeros((n_labels, n_labels)))
        parameters = (model.weights, model.transitions)
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        for batch in list(batches) * epochs:
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, model.gradient(batch)
            ):
                accumulator += gradient**2
                parameter -= learning_rate * gradient / np.sqrt(accumulator)
        return model


def _gold_transitions(example: Example) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and current label for each segment of the gold segmentation."""
    lattice = example.lattice
    labels = np.full(lattice.bounds[-1], OUTSIDE)
    is_start = np.ones(lattice.bounds[-1], bool)
    for first, last, label in zip(
        lattice.first[example.candidates],
        lattice.last[example.candidates],
        example.labels,
    ):
        labels[first : last + 1], is_start[first + 1 : last + 1] = label, False
    previous_labels = np.roll(labels, 1)
    previous_labels[lattice.bounds[:-1]] = OUTSIDE
    return previous_labels[is_start], labels[is_start]
