"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999), as sorted hash arrays.

    P(c | history) = share(history, c) + backoff(history) * P(c | history without its oldest character)

``share`` is the discounted n-gram count divided by the history count, and ``backoff`` is the probability mass freed by
discounting. Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barlytics.llm.arrays import GOLDEN_RATIO, lengths_to_offsets, chain, find
from barlytics.llm.text import decoded

WINDOW_SYMBOLS = 1 << 21

# The lowest order backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 0x110000

PADDING = 0
SPACE = ord(" ")


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


@dataclass(frozen=True)
class Symbols:
    """Texts normalized to lowercase letters and marks, with one space per run of other characters and at the end.

    Each text is prefixed with ``order - 1`` ``PADDING`` symbols so that n-grams never cross text boundaries.
    """

    codes: np.ndarray
    bounds: np.ndarray
    has_letter: np.ndarray
    order: int

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Symbols":
        strings = decoded(texts)
        codes = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32)
        starts = lengths_to_offsets([len(string) + 1 for string in strings])[:-1]
        alphabet = np.flatnonzero(np.bincount(codes))
        normalized = np.zeros(alphabet[-1] + 1, np.uint32)
        is_letter = np.zeros(alphabet[-1] + 1, bool)
        normalized[alphabet], is_letter[alphabet] = [
            _normalize_code_point(c) for c in alphabet
        ], [chr(c).isalpha() for c in alphabet]
        has_letter = np.logical_or.reduceat(is_letter[codes], starts)
        codes = normalized[codes]
        keep_mask = codes != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        lengths = np.add.reduceat(keep_mask, starts)
        padded = np.insert(
            codes[keep_mask],
            np.repeat(lengths_to_offsets(lengths)[:-1], order - 1),
            PADDING,
        )
        return cls(padded, lengths_to_offsets(lengths + order - 1), has_letter, order)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds) - self.order + 1

    def windows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each size-bounded window's start, distinct n-grams (one per row) and n-gram index for each symbol."""
        for start in range(self.order - 1, len(self.codes), WINDOW_SYMBOLS):
            window = self.codes[start - self.order + 1 : start + WINDOW_SYMBOLS]
            ngrams = np.lib.stride_tricks.sliding_window_view(window, self.order)
            keys = np.zeros(len(ngrams), np.uint64)
            for column in ngrams.T:
                keys += column
                keys *= GOLDEN_RATIO
            encoded = pa.array(keys).dictionary_encode()
            ngram_idx = encoded.indices.to_numpy().astype(np.intp)
            unique_idx = np.empty(len(encoded.dictionary), np.intp)
            unique_idx[ngram_idx] = np.arange(len(ngram_idx))
            yield start, ngrams[unique_idx], ngram_idx


def ngram_keys(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes of the n-gram suffixes and of their histories for each suffix length, starting at 1."""
    suffix = chain(np.ones(len(ngrams), np.uint64), ngrams[:, -1])
    history = np.full(len(ngrams), 2, np.uint64)
    yield suffix, history
    for previous_codes in ngrams.T[-2::-1]:
        suffix = chain(suffix, previous_codes)
        history = chain(history, previous_codes)
        yield suffix, history


class SortedHashArray(NamedTuple):
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, parts: list[tuple[np.ndarray, np.ndarray]]) -> "SortedHashArray":
        keys, values = map(np.concatenate, zip(*parts))
        sort_idx = np.argsort(keys)
        return cls(keys[sort_idx], values[sort_idx].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        index, is_present = find(self.keys, keys)
        return np.where(is_present, self.values[index], default)


class CharacterModel(NamedTuple):
    shares: SortedHashArray
    backoffs: SortedHashArray

    @classmethod
    def fit(cls, symbols: Symbols) -> "CharacterModel":
        """Fit a model on texts that contain at least one symbol."""
        window_counts = [
            (ngrams, np.bincount(ngram_idx))
            for _, ngrams, ngram_idx in symbols.windows()
        ]
        ngrams, counts = map(np.concatenate, zip(*window_counts))
        not_padding = ngrams[:, -1] != PADDING
        rows = np.flatnonzero(not_padding)
        counts = counts[not_padding]
        discounted_probs = []
        backoffs = []
        for suffix, history in reversed(list(ngram_keys(ngrams))):
            keys, unique_idx, suffix_idx = np.unique(
                suffix[rows], return_index=True, return_inverse=True
            )
            counts = np.bincount(suffix_idx, counts)
            rows = rows[unique_idx]
            n_singletons = np.count_nonzero(counts == 1) + 1
            n_doubletons = np.count_nonzero(counts == 2) + 1
            discount = n_singletons / (n_singletons + 2 * n_doubletons)
            history_keys, history_idx = np.unique(history[rows], return_inverse=True)
            totals = np.bincount(history_idx, counts)
            discounted_probs.append((keys, (counts - discount) / totals[history_idx]))
            backoffs.append(
                (history_keys, discount * np.bincount(history_idx) / totals)
            )
            counts = np.ones(len(rows))
        return cls(SortedHashArray.of(discounted_probs), SortedHashArray.of(backoffs))


def cross_entropies(models: list[CharacterModel], symbols: Symbols) -> np.ndarray:
    """Return a text-by-model matrix of cross-entropies in bits per symbol. Duplicate n-grams share one lookup."""
    bits = np.zeros((len(symbols.per_text), len(models)))
    for start, ngrams, ngram_idx in symbols.windows():
        keys_by_order = []
        for suffix, history in ngram_keys(ngrams):
            keys_by_order.append(
                (
                    *np.unique(suffix, return_inverse=True),
                    *np.unique(history, return_inverse=True),
                )
            )
        offsets = np.clip(symbols.bounds - start, 0, len(ngram_idx))
        text_idx = np.flatnonzero(np.diff(offsets))
        for model_idx, (discounted_probs, backoffs) in enumerate(models):
            probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
            for suffixes, suffix, histories, history in keys_by_order:
                probability = (
                    discounted_probs.get(suffixes, 0)[suffix]
                    + backoffs.get(histories, 1)[history] * probability
                )
            surprisals = -np.log2(probability) * (ngrams[:, -1] != PADDING)
            bits[text_idx, model_idx] += np.add.reduceat(
                surprisals[ngram_idx], offsets[text_idx]
            )
    return bits / np.maximum(symbols.per_text, 1)[:, None]
