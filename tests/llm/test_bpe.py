"""Test BPE encoding against tiktoken and decoding by round trip. All texts are synthetic."""

import itertools
import random
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import regex

from barlytics.llm import bpe
from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    make_reference_encoder,
    random_text,
)

TEXTS = [
    "",
    " ",
    "Hello world, it's 2024: we'll   see.\n\n  \tIndented\r\n",
    "<|endoftext|>",
    "naïve Straße 桜が咲く 🙂👩‍👩‍👧 ٣٤ \u00a0 \u3000x \0\x1c",
    "a" * 30_000,
    "ab" * 700 + " " * 300 + "=" * 257,
    random_text(100_000, 1),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def test_encoding_matches_tiktoken_on_random_texts(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 50)
    rng = random.Random(1)
    encoder = bpe.Encoder(vocabulary)
    reference_encoder = make_reference_encoder(vocabulary)
    for alphabet in (" \n\t'stl1é\u00a0.\x1c\u2028", "aeinrst ", "ab", "01 "):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(1500)
        ]
        assert encoder(pa.array(texts, pa.binary())).to_pylist() == list(
            map(reference_encoder, texts)
        )


def test_encoding_matches_tiktoken_on_letter_and_punctuation_combinations(vocabulary):
    parts = ["a", "Z", "s", "ll", "'", " ", "\n", ".", "1", "é", "\u0301", "’"]
    texts = list(map("".join, itertools.product(parts, repeat=4)))
    encoded = bpe.Encoder(vocabulary)(pa.array(texts, pa.binary()))
    assert encoded.to_pylist() == list(map(make_reference_encoder(vocabulary), texts))


def test_word_is_cached_once_regardless_of_trailing_delimiter(vocabulary):
    encoder = bpe.Encoder(vocabulary)
    encoder(pa.array([b" word word, word. word\n word!"]))
    assert [word for word in encoder.words.to_pylist() if b"word" in word] == [b" word"]


def test_encoding_matches_tiktoken_on_new_unicode_letters_and_numbers(vocabulary):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    newly_assigned = [
        character
        for character in alphanumerics
        if unicodedata.category(character) == "Cn"
    ]
    # After a letter or number, 's is one token. Otherwise, the apostrophe is grouped with the preceding character.
    texts = [
        f"a{character}'s 1" for character in newly_assigned + alphanumerics[::100]
    ] + TEXTS[:5]
    encoded = bpe.Encoder(vocabulary)(pa.array(texts, pa.binary()))
    assert encoded.to_pylist() == list(map(make_reference_encoder(vocabulary), texts))


def test_merges_leftmost_lowest_rank_pair_first():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"ba": 257,
        b"x y": 258,
    }
    encoder = bpe.Encoder(bpe.Vocabulary.from_ranks(ranks, pattern=".+"))
    token_ids = encoder(pa.array([b"aaa", b"baa", b"x y", b"x yz"])).to_pylist()
    assert token_ids == [[256, 97], [98, 256], [258], list(b"x yz")]


def test_minimum_trees_return_minimum_after_updates():
    rng = np.random.default_rng(1)
    leaves = rng.integers(100, size=(5, 16))
    tree_indices = np.arange(5)
    trees = bpe.MinimumTrees.over(leaves)
    for _ in range(200):
        positions = rng.integers(16, size=5)
        values = rng.integers(100, size=5)
        leaves[tree_indices, positions] = values
        trees.update(tree_indices, positions, values)
        assert trees.minimum(tree_indices).tolist() == leaves.min(axis=1).tolist()


def test_dataframe_round_trip_is_lossless(spark, vocabulary):
    docs_df = make_documents_df(spark, [*enumerate(TEXTS), (2, TEXTS[2]), (None, None)])
    reference_encoder = make_reference_encoder(vocabulary)
    for result_df in (
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary),
        bpe.round_trip(docs_df, vocabulary),
    ):
        rows = result_df.collect()
        assert len(rows) == len(TEXTS) + 2 and conflicting_columns_preserved(rows)
        for row in rows:
            assert (
                row.token_ids == reference_encoder(row.text or "")
                and row.decoded == (row.text or "").encode()
            )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = enumerate([[15496, 995], None, [15496, None], [-1], [10**12], []])
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "n int, token_ids array<long>").coalesce(1),
        vocabulary,
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        b"Hello world",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.round_trip(make_documents_df(spark, []), vocabulary).collect() == []
