"""Byte-level byte-pair encoding (BPE) and decoding with a given rank file.

A regex pre-tokenizes each text into pieces, and each piece starts as single-byte tokens. The adjacent pair whose
concatenation has the lowest rank is merged, leftmost first on ties, until no pair has a rank. A segment tree over the
byte positions holds that pair at its root, and each merge updates three leaves, so a piece of n bytes takes
O(n log n). Each task caches the words it has encoded and vectorizes the tree updates across uncached words.
"""

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    chunk_slices,
    find,
    flatten_binary_array,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from barlytics.llm.text import decoded, map_texts, expand_struct

# The pre-tokenization pattern used with the public byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"

# Letters and numbers added after Unicode 16.0. The regex package recognizes them, but tiktoken does not.
RECENT_UNICODE_CHARACTERS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    r"\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f"
)

LEAVES_PER_BATCH = 1 << 17
SMALL_PIECE_COUNT = 8
IDS_PER_BATCH = 1 << 20
REMEMBERED_WORDS = 1 << 18

NO_TOKEN = -1
NO_PAIR = np.iinfo(np.int64).max
POSITION_MASK = (1 << 32) - 1
IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

type Indices = np.ndarray | int
type Store = np.ndarray | memoryview


@dataclass(frozen=True)
class MinimumTrees:
    """Min segment trees of equal, power-of-two width. Node 1 is each tree's root; node n has children 2n and 2n + 1."""

    nodes: Store
    width: int
    least: Callable[[Indices, Indices], Indices] = np.minimum

    @classmethod
    def over(cls, leaves: np.ndarray) -> "MinimumTrees":
        nodes = np.concatenate([leaves, leaves], axis=1)
        level_size = leaves.shape[1]
        while level_size > 1:
            children = nodes[:, level_size : 2 * level_size]
            nodes[:, level_size // 2 : level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            level_size //= 2
        return cls(nodes.ravel(), leaves.shape[1])

    def minimum(self, tree_indices: Indices) -> Indices:
        return self.nodes[tree_indices * 2 * self.width + 1]

    def update(
        self, tree_indices: Indices, positions: Indices, values: Indices
    ) -> None:
        """Set one leaf in each selected tree and recompute its ancestors up to the root."""
        nodes = self.nodes
        min_fn = self.least
        base = tree_indices * 2 * self.width
        node = positions + self.width
        for _ in range(self.width.bit_length() - 1):
            index = base + node
            nodes[index] = values
            values = min_fn(values, nodes[index ^ 1])
            node >>= 1
        nodes[base + 1] = values


@dataclass(frozen=True)
class PieceChains:
    """BPE merge state: for each piece, a doubly linked list of tokens by byte position and a segment tree of pairs."""

    ids: Store
    following: Store
    preceding: Store
    trees: MinimumTrees
    leaves: Callable[[Indices, Indices, Indices], Indices]

    def one_at_a_time(self, leaf_fn: Callable[[int, int, int], int]) -> "PieceChains":
        """Return a view of the same memory that uses Python ints, much faster than NumPy for a single piece."""
        trees = MinimumTrees(memoryview(self.trees.nodes), self.trees.width, min)
        return PieceChains(
            *map(memoryview, (self.ids, self.following, self.preceding)), trees, leaf_fn
        )

    def merge_best_pair(self, pieces: Indices) -> None:
        best_pair = self.trees.minimum(pieces)
        base = pieces * self.trees.width
        merged_id = best_pair >> 32
        left = best_pair & POSITION_MASK
        prev_pos = self.preceding[base + left]
        right = self.following[base + left]
        next_pos = self.following[base + right]
        self.ids[base + left], self.ids[base + right] = merged_id, NO_TOKEN
        self.following[base + left], self.preceding[base + next_pos] = next_pos, left
        self.trees.update(pieces, right, NO_PAIR)
        self.trees.update(
            pieces,
            prev_pos,
            self.leaves(self.ids[base + prev_pos], merged_id, prev_pos),
        )
        self.trees.update(
            pieces, left, self.leaves(merged_id, self.ids[base + next_pos], left)
        )


def _make_splitter(pattern: str, texts: list[str]) -> Callable[[str], list[str]]:
    """Return a pre-tokenizer that splits text into matches of ``pattern``.

    To match tiktoken, ``SPLIT_PATTERN`` treats ``RECENT_UNICODE_CHARACTERS`` as punctuation. Excluding them from the
    letter and number classes slows down every match, so it is done only if one of them occurs in ``texts``.
    """
    if pattern != SPLIT_PATTERN or not re.search(
        f"[{RECENT_UNICODE_CHARACTERS}]", "".join(set("".join(texts)))
    ):
        return regex.compile(pattern).findall
    for category in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(
            category, f"[{category}--[{RECENT_UNICODE_CHARACTERS}]]"
        )
    return regex.compile(pattern, regex.VERSION1).findall


def _concat_adjacent_lists(ids: pa.Array, offsets: np.ndarray | pa.Array) -> pa.Array:
    """Concatenate each group of adjacent lists delimited by ``offsets``."""
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank, which is also the token ID, and the rank of every mergeable pair."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        pairs = [
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        pair_keys, pair_ranks = map(np.array, zip(*sorted(pairs), (NO_PAIR, 0)))
        tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        return cls(
            tokens,
            np.array([ranks[bytes([byte])] for byte in range(256)]),
            pair_keys,
            pair_ranks,
            pattern,
        )

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``.

        Only the submitting machine needs the file, since the vocabulary is serialized with the tasks.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb"
        ) as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Pack each pair as ``rank << 32 | position``, so the minimum leaf is the leftmost lowest-ranked pair."""
        pair_index, found = find(self.pair_keys, left << 32 | right)
        return np.where(found, self.pair_ranks[pair_index] << 32 | positions, NO_PAIR)

    def _leaf(self, left: int, right: int, position: int) -> int:
        keys = memoryview(self.pair_keys)
        key = left << 32 | right
        pair_index = bisect_left(keys, key)
        return (
            self.pair_ranks.item(pair_index) << 32 | position
            if keys[pair_index] == key
            else NO_PAIR
        )

    def _merge(self, padded: np.ndarray) -> None:
        """Apply BPE merges in place.

        Each row holds a piece's byte IDs, padded with at least one ``NO_TOKEN`` that acts as a sentinel for both ends.
        """
        pieces, positions = map(np.arange, padded.shape)
        trees = MinimumTrees.over(
            self._leaves(padded, np.roll(padded, -1, axis=1), positions)
        )
        following, preceding = (
            np.tile(np.roll(positions, shift), len(pieces)) for shift in (-1, 1)
        )
        vectorized_chains = PieceChains(
            padded.ravel(), following, preceding, trees, self._leaves
        )
        while (
            len(pieces := pieces[trees.minimum(pieces) != NO_PAIR]) > SMALL_PIECE_COUNT
        ):
            vectorized_chains.merge_best_pair(pieces)
        scalar_chains = vectorized_chains.one_at_a_time(self._leaf)
        for piece in pieces.tolist():
            while scalar_chains.trees.minimum(piece) != NO_PAIR:
                scalar_chains.merge_best_pair(piece)

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token IDs. An exact vocabulary match is used even if no merges would produce it."""
        exact_ids = pc.index_in(pieces, self.tokens).fill_null(NO_TOKEN).to_numpy()
        data, offsets = flatten_binary_array(pieces)
        lengths = np.diff(offsets)
        widths = np.where(
            exact_ids == NO_TOKEN, 1 << np.frexp(lengths)[1].astype(np.int64), 0
        )
        matched_indices = np.flatnonzero(widths == 0)
        parts = [
            (
                matched_indices,
                exact_ids[matched_indices],
                np.ones(len(matched_indices), np.int64),
            )
        ]
        for width in np.unique(widths[widths > 0]):
            bucket = np.flatnonzero(widths == width)
            for batch in (
                bucket[chunk]
                for chunk in chunk_slices(widths[bucket], LEAVES_PER_BATCH)
            ):
                padded = np.full((len(batch), width), NO_TOKEN)
                padded[np.arange(width) < lengths[batch, None]] = self.byte_ids[
                    data[concat_ranges(offsets[batch], lengths[batch])]
                ]
                self._merge(padded)
                token_mask = padded != NO_TOKEN
                parts.append((batch, padded[token_mask], token_mask.sum(axis=1)))
        piece_indices, ids, n_ids = map(np.concatenate, zip(*parts))
        return to_list_array(ids.astype(np.int32), n_ids).take(
            np.argsort(piece_indices)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        strings = decoded(texts)
        pieces = pa.array(
            map(_make_splitter(self.pattern, strings), strings), pa.list_(pa.binary())
        )
        return _concat_adjacent_lists(self.encode_pieces(pieces.values), pieces.offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes, or null if the list is null or contains a null or unknown ID."""
        flat_ids = ids.flatten().fill_null(NO_TOKEN).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        n_unknown = np.diff(
            lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[offsets]
        )
        data, token_offsets = flatten_binary_array(tokens.fill_null(b""))
        return pc.if_else(
            pc.and_(ids.is_valid(), n_unknown == 0),
            to_binary_array(data, token_offsets[offsets]),
            None,
        )


class Encoder:
    """Encodes texts with a word-level cache, so repeated words are split and merged only once.

    With ``SPLIT_PATTERN``, a piece always starts at a space adjacent to a printable ASCII character, and at any ASCII
    non-letter that follows an ASCII letter. The text on each side of such a boundary splits independently, so a word
    has the same cache entry regardless of trailing punctuation. No boundaries are assumed for other patterns, so each
    text is treated as a single word.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.vocabulary.pattern == SPLIT_PATTERN:
            is_printable = (data > ord(" ")) & (data <= ord("~"))
            is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (
                is_printable[:-2] | is_printable[2:]
            )
            is_letter = IS_ASCII_LETTER[data]
            is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        n_cached = len(self.words)
        words = pa.concat_arrays(
            [self.words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self.ids, self.vocabulary.encode(words.dictionary[n_cached:])]
        )
        self.words, self.ids = (
            words.dictionary[:REMEMBERED_WORDS],
            ids[:REMEMBERED_WORDS],
        )
        return _concat_adjacent_lists(
            ids.take(words.indices[n_cached:]),
            np.searchsorted(word_offsets, text_offsets),
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column encoding the full text. Special token strings are treated as ordinary text.

    Rows are encoded independently, without a shuffle, so duplicates are preserved and empty input gives empty output.
    A null or empty text has no token IDs. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return docs.withColumn(
        "token_ids", map_texts(Encoder(vocabulary), text_column, "array<int>")
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column, which is null for a null list, a null ID or an unknown ID."""

    @F.arrow_udf("binary")
    def to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in chunk_slices(
                ids.value_lengths().fill_null(0).to_numpy(), IDS_PER_BATCH
            ):
                yield vocabulary.decode(ids[chunk])

    return docs.withColumn("decoded", to_bytes(F.col(ids_column).cast("array<long>")))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Encode and then decode in a single UDF, avoiding a second transfer to a Python worker."""
    encoder = Encoder(vocabulary)

    def encode_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return to_struct_array(token_ids=ids, decoded=vocabulary.decode(ids))

    return expand_struct(
        docs,
        map_texts(
            encode_decode, text_column, "struct<token_ids: array<int>, decoded: binary>"
        ),
    )
