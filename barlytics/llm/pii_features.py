"""Extracts candidate segments from passages and computes their segment-level features.

An entity must contain a *trigger*: a digit, a plain or obfuscated at sign, or a capital after a title such as "Dr.".
Text far from any trigger has only one possible segmentation, so only the passages around triggers are processed.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import NamedTuple
from zlib import crc32

import numpy as np

from barlytics.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    chain,
    mix64,
    parent_indices,
)
from barlytics.llm.pii_patterns import luhn_sum
from barlytics.llm.semi_crf import EXTENTS, MAX_SEGMENT_TOKENS, N_FEATURES, Lattice

# Honorifics in English, German, French and Spanish.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Mlle", "Sr", "Sra")

TRIGGER_PATTERN = re.compile(
    rf"[0-9]+|@|[\[(](?:at|AT)[\])]|(?:{'|'.join(TITLES)})\.? [A-ZÀ-Þ]"
)
TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
CONTEXT_CHARACTERS = 48
MARGIN_TOKENS = 2 * MAX_SEGMENT_TOKENS
PIECE_TOKENS = 16 * MARGIN_TOKENS

INVERSE_RATIO = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))


class Passage(NamedTuple):
    """A substring starting at ``offset`` in its source text. Only entities that start within ``core`` are reported."""

    text: str
    offset: int
    core: range


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and stop of the context windows around triggers, merging windows that touch or overlap."""
    start, stop = 0, None
    for trigger in TRIGGER_PATTERN.finditer(text):
        if stop is None or trigger.start() - CONTEXT_CHARACTERS > stop:
            if stop is not None:
                yield start, stop
            start = max(0, trigger.start() - CONTEXT_CHARACTERS)
        stop = trigger.end() + CONTEXT_CHARACTERS
    if stop is not None:
        yield start, stop


def extract_passages(text: str) -> Iterator[Passage]:
    """Yield the context windows around triggers, splitting long ones (e.g. numeric tables) into overlapping chunks."""
    for start, stop in _stretches(text):
        tokens = (
            TOKEN_PATTERN.finditer(text, start, stop)
            if stop - start > PIECE_TOKENS
            else ()
        )
        split_points = [
            start,
            *(
                token.start()
                for token in islice(tokens, MARGIN_TOKENS, None, MARGIN_TOKENS)
            ),
            stop,
        ]
        step = PIECE_TOKENS // MARGIN_TOKENS
        for first in range(0, len(split_points) - 1, step):
            core = split_points[first : first + step + 1]
            padded = split_points[max(first - 1, 0) : first + step + 2]
            yield Passage(
                text[padded[0] : padded[-1]], padded[0], range(core[0], core[-1])
            )


def _token_features(token: str) -> tuple[int, ...]:
    """Return a token's features.

    These are its word, shape and class hashes, its digit count, whether it exceeds 255 or three digits, its Luhn sums
    at both parities, whether it is a word, and whether it is alphanumeric.
    """
    digits = (
        [int(digit) for digit in token] if token.isascii() and token.isdigit() else []
    )
    if digits:
        kind, shape = "number", "9" * min(len(digits), 20)
    elif token in TITLES or token.lower() in ("at", "dot") or not token.isalnum():
        kind = shape = "title" if token in TITLES else token.lower()
    elif token.isalpha():
        kind, shape = "word", (
            "Word" if token.istitle() else "WORD" if token.isupper() else "word"
        )
    else:
        kind, shape = "word", "long code" if len(token) > 12 else "code"
    exceeds_octet = bool(digits) and (len(digits) > 3 or int(token) > 255)
    hashes = (
        crc32(name.encode())
        for name in (shape + token[0] if digits else token.lower(), shape, kind)
    )
    return (
        *hashes,
        len(digits),
        exceeds_octet,
        luhn_sum(digits),
        luhn_sum([*digits, 0]),
        kind == "word",
        token.isalnum(),
    )


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of passages. A token is an alphanumeric run or any other non-whitespace character."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_trigger: np.ndarray
    descriptions: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Tokens":
        """Tokenize passages, each of which must contain a token. ``starts`` and ``ends`` are passage-relative."""
        token_ids = []
        spans = []
        is_trigger = []
        vocabulary = {}
        for text in texts:
            token_spans = [token.span() for token in TOKEN_PATTERN.finditer(text)]
            token_ids += [
                vocabulary.setdefault(text[start:end], len(vocabulary))
                for start, end in token_spans
            ]
            spans.append(np.array(token_spans))
            is_trigger.append(np.zeros(len(token_spans), bool))
            is_trigger[-1][
                np.searchsorted(
                    spans[-1][:, 1],
                    [match.end() for match in TRIGGER_PATTERN.finditer(text)],
                )
            ] = True
        features = np.array([_token_features(token) for token in vocabulary])[token_ids]
        return cls(
            lengths_to_offsets(list(map(len, spans))),
            *np.concatenate(spans).T,
            np.concatenate(is_trigger),
            features,
        )

    def lattice(self) -> Lattice:
        """Build the lattice of candidate segments and their hashed features.

        A candidate contains a trigger, starts with a letter, digit, "+" or "(", and ends with a letter or digit.
        """
        (
            word,
            shape,
            kind,
            digit_counts,
            exceeds_octet,
            luhn_even,
            luhn_odd,
            is_word,
            is_alphanumeric,
        ) = self.descriptions.T
        passage_ids = parent_indices(np.diff(self.bounds))
        space_before = self.starts != np.roll(self.ends, 1)
        can_start = (
            (is_alphanumeric > 0) | (word == crc32(b"+")) | (word == crc32(b"("))
        )

        last = np.flatnonzero(is_alphanumeric).repeat(len(EXTENTS))
        first = last - np.resize(EXTENTS, len(last))
        in_passage = first >= self.bounds[passage_ids[last]]
        first, last = first[in_passage], last[in_passage]
        trigger_prefix_sums = lengths_to_offsets(self.is_trigger)
        is_candidate = can_start[first] & (
            trigger_prefix_sums[last + 1] > trigger_prefix_sums[first]
        )
        first, last = first[is_candidate], last[is_candidate]

        def segment_sum(values: np.ndarray) -> np.ndarray:
            prefix_sums = np.cumulative_sum(values, include_initial=True)
            return prefix_sums[last + 1] - prefix_sums[first]

        def segment_hash(values: np.ndarray) -> np.ndarray:
            """Compute a rolling hash of each segment's values and the whitespace gaps between them."""
            powers, inverses = (
                np.cumprod(np.full(len(values), base))
                for base in (GOLDEN_RATIO, INVERSE_RATIO)
            )
            terms = mix64(2 * values + space_before) * powers
            return chain(
                (segment_sum(terms) - terms[first]) * inverses[first], values[first]
            )

        def gather(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
            same_passage = (indices >= self.bounds[passage_ids[last]]) & (
                indices < self.bounds[passage_ids[last] + 1]
            )
            return values.take(indices, mode="clip") * same_passage

        def count_tokens(*tokens: str) -> np.ndarray:
            return segment_sum(
                np.isin(word, [crc32(token.encode()) for token in tokens])
            )

        is_odd = np.cumsum(digit_counts) % 2
        luhn_sums = [
            segment_sum(np.where(is_odd == parity, luhn_even, luhn_odd))
            for parity in (0, 1)
        ]
        passes_luhn = np.choose(is_odd[last], luhn_sums) % 10 == 0
        n_digits = segment_sum(digit_counts).clip(max=21)
        n_words = segment_sum(is_word)
        n_spaces = segment_sum(space_before) - space_before[first]
        shape_hash = segment_hash(shape)
        kind_hash = segment_hash(kind)
        all_octets = segment_sum(exceeds_octet) == 0
        left_context = (
            gather(first - 1, kind),
            space_before[first],
            gather(first - 2, kind) * ~space_before[first],
        )
        right_context = (
            gather(last + 1, kind),
            gather(last + 1, ~space_before),
            gather(last + 2, kind * ~space_before),
        )
        after_title = gather(first - 1, kind == crc32(b"title")) | gather(
            first - 2, kind == crc32(b"title")
        )
        features = (
            (last - first,),
            (shape_hash, all_octets),
            (shape_hash, passes_luhn),
            (shape_hash, after_title),
            (shape_hash, word[first]),
            (kind_hash, all_octets),
            (n_digits, n_words.clip(max=2), passes_luhn),
            (
                count_tokens("@", "at").clip(max=2),
                count_tokens(".", "dot").clip(max=4),
                count_tokens(":"),
                n_spaces.clip(max=5),
            ),
            (shape[first], *left_context),
            (shape[last], *right_context),
            (shape[last], gather(last + 1, shape), after_title),
            (
                space_before[first],
                gather(last + 1, ~space_before),
                gather(last + 2, is_alphanumeric * ~space_before),
            ),
            (kind[first], gather(first + 1, kind), gather(first + 1, space_before)),
            (kind[last], gather(last - 1, kind), space_before[last]),
            (gather(first - 1, word),),
            (gather(first - 2, word),),
            (word[last],),
        )
        feature_hashes = (
            reduce(chain, parts, np.full(len(last), n, np.uint64))
            for n, parts in enumerate(features, start=1)
        )
        return Lattice(
            self.bounds,
            first,
            last,
            np.stack(
                [(h % N_FEATURES).astype(np.int32) for h in feature_hashes], axis=1
            ),
        )
