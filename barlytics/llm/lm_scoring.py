"""Scores documents with a word n-gram model represented as a weighted backoff automaton.

A state is a history of fewer than ``order`` tokens. It has an arc for each token that followed it in training, and a
failure arc to the same history without its oldest token. With a Dirichlet prior of weight ``a`` (MacKay and Peto, 1995)

    P(token | history) = (count(history, token) + a * P(token | shorter history)) / (count(history) + a),

so a failure arc has weight ``a / (count(history) + a)`` and each state's probabilities sum to one. The empty history
is a unigram model with add-one smoothing, which reserves one pseudocount for out-of-vocabulary tokens.

The model is not pruned, so it grows with the corpus and is never built on a single node. Each block of documents
receives the global counts of its own n-grams and builds only the part of the automaton reachable from its texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import lengths_to_offsets, chain, find, concat_ranges
from barlytics.llm.blocks import BLOCK_BYTES, TextBlocks
from barlytics.llm.text import WHITE_SPACE, Words, utf8
from barlytics.workspace import materialize_as_parquet, new_temp_path

ORDER = 2
PRIOR_WEIGHT = 1000.0
LANE_TOKENS = 128

END = 0
ROOT = 0


@dataclass(frozen=True)
class TokenStream:
    """The concatenated tokens of a block's texts. Each end token is also the initial history of the next text."""

    tokens: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TokenStream":
        words = Words.of(texts, WHITE_SPACE)
        return cls(
            np.insert(words.fingerprints(), words.text_bounds[1:], END),
            words.per_text + 1,
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram end positions and fingerprints. No n-gram extends back past its text's initial history."""
        ends = np.flatnonzero(concat_ranges(0, self.per_text) >= length - 2)
        keys = self.tokens[ends - length + 1]
        for lag in range(length - 2, -1, -1):
            keys = chain(keys, self.tokens[ends - lag])
        return ends, keys

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.per_text)[:-1])


@dataclass(frozen=True)
class BackoffAutomaton:
    """Arcs sorted by ``state << 32 | label``, and one failure arc per state. Weights are base-10 logarithms."""

    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray
    order: int

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state, following failure arcs until an arc matches. The root matches every label."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            current = states[pending]
            arc, matched = find(self.arc_keys, current << 32 | labels[pending])
            weights[pending] += np.where(
                matched, self.arc_weights[arc], self.failure_weights[current]
            )
            states[pending] = np.where(
                matched, self.arc_targets[arc], self.failure_targets[current]
            )
            pending = pending[~matched]
        return states, weights

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the weight of each label in a single left-to-right pass over the stream.

        The stream is split into lanes that are processed in lockstep. A state depends only on the last ``order - 1``
        labels, so each lane initializes its state by first consuming that many labels from the previous lane.
        """
        lane_starts = np.arange(0, len(labels), LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT)
        weights = []
        for offset in range(1 - self.order, LANE_TOKENS):
            states, step_weights = self.step(
                states, labels.take(lane_starts + offset, mode="wrap")
            )
            weights.append(step_weights)
        return np.stack(weights[self.order - 1 :], axis=1).ravel()[: len(labels)]


def compile_automaton(
    stream: TokenStream,
    labels: np.ndarray,
    counts: Sequence[np.ndarray],
    unigram_probs: np.ndarray,
    prior_weight: float,
) -> BackoffAutomaton:
    """Build the states and arcs reachable from ``stream``. ``counts`` holds its sorted n-grams' counts, by length.

    Every n-gram is an outgoing arc of its history's state. N-grams shorter than the model order are also states.
    """
    order = len(counts)
    ngram_by_position = labels
    probability = unigram_probs
    state_offsets = lengths_to_offsets([1, *map(len, counts)])
    start_state = state_offsets[1] + labels[-1] if order > 1 else ROOT
    label = np.arange(len(unigram_probs))
    source = backoff_state = np.full(len(unigram_probs), ROOT)
    arcs = []
    failure_arcs = [(np.array([ROOT]), np.zeros(1))]
    for length, count in enumerate(counts, start=1):
        if length > 1:
            ends, keys = stream.ngrams(length)
            ngram_ids = np.unique(keys, return_inverse=True)[1]
            end_by_ngram = np.empty(len(count), np.int64)
            end_by_ngram[ngram_ids] = ends
            history = ngram_by_position[end_by_ngram - 1]
            suffix = ngram_by_position[end_by_ngram]
            label = labels[end_by_ngram]
            probability = (count + prior_weight * probability[suffix]) / (
                counts[length - 2][history] + prior_weight
            )
            source = state_offsets[length - 1] + history
            backoff_state = state_offsets[length - 1] + suffix
            ngram_by_position = np.zeros_like(labels)
            ngram_by_position[ends] = ngram_ids
        target = backoff_state
        if length < order:
            target = state_offsets[length] + np.arange(len(count))
            failure_arcs.append(
                (backoff_state, np.log10(prior_weight / (count + prior_weight)))
            )
        target = np.where(label == labels[-1], start_state, target)
        has_arc = (count > 0) | (length == 1)
        arcs.append(
            (
                (source << 32 | label)[has_arc],
                target[has_arc],
                np.log10(probability[has_arc]),
            )
        )
    keys, targets, weights = map(np.concatenate, zip(*arcs))
    key_order = np.argsort(keys)
    return BackoffAutomaton(
        keys[key_order],
        targets[key_order],
        weights[key_order],
        *map(np.concatenate, zip(*failure_arcs)),
        order,
    )


def _count_ngrams(rows: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct n-grams and their counts in the block's training texts."""
    stream = TokenStream.of(rows["text"])
    ends, keys = stream.ngrams(length)
    is_training = np.repeat(
        rows["trains"].to_numpy(zero_copy_only=False), stream.per_text
    )[ends]
    distinct_keys, ngram_ids = np.unique(keys, return_inverse=True)
    return distinct_keys, np.bincount(
        ngram_ids[is_training], minlength=len(distinct_keys)
    )


def score_documents(
    docs: DataFrame,
    trains: Column,
    order: int = ORDER,
    prior_weight: float = PRIOR_WEIGHT,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``trains`` is true, then score every row.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. N-grams are identified by
    64-bit fingerprints. The result has one row for each input row: its id, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (total training tokens), and the text's log10 probability
    under the add-one unigram model (``base_score``) and under the automaton (``score``).

    A null text is treated as empty, so it has one token. A null ``trains`` holds the row out. Duplicate rows are each
    counted, and ids are only passed through. Without training rows every score is 0; empty input gives empty output.
    """
    if order < 1 or prior_weight <= 0:
        raise ValueError("order and prior_weight must be positive")
    texts = docs.select(
        id_column, F.coalesce(trains, F.lit(False)), utf8(text_column)
    ).toDF("id", "trains", "text")
    blocks = TextBlocks.pack(
        texts, new_temp_path(docs.sparkSession, "text-blocks"), block_bytes
    )
    unigram_counts, *higher_order_counts = (
        blocks.count(partial(_count_ngrams, length=length))
        for length in range(1, order + 1)
    )
    unigram_counts = materialize_as_parquet(unigram_counts, "word-counts")
    train_tokens, vocab_size = (
        total or 0
        for total in unigram_counts.agg(F.sum("n_counted"), F.sum("n_distinct")).first()
    )

    def score_block(rows: pa.RecordBatch, counts: list[np.ndarray]) -> pa.Table:
        stream = TokenStream.of(rows["text"])
        labels = np.unique(stream.tokens, return_inverse=True)[1]
        unigram_probs = (counts[0] + 1) / (train_tokens + vocab_size + 1)
        automaton = compile_automaton(
            stream, labels, counts, unigram_probs, prior_weight
        )
        return pa.table(
            {
                "id": rows["id"],
                "held_out": ~rows["trains"].to_numpy(zero_copy_only=False),
                "n_tokens": stream.per_text,
                "n_known": stream.sum_per_text(np.sign(counts[0])[labels]),
                "train_tokens": np.full(len(rows), train_tokens),
                "base_score": stream.sum_per_text(np.log10(unigram_probs)[labels]),
                "score": stream.sum_per_text(automaton.traverse(labels)),
            }
        )

    schema = f"""id {texts.dtypes[0][1]}, held_out boolean, n_tokens long, n_known long,
        train_tokens long, base_score double, score double"""
    return blocks.map_with_totals(
        [unigram_counts, *higher_order_counts], score_block, schema
    ).withColumnRenamed("id", id_column)
