"""Test corpus-wide counts against ``Counter``, with and without relay levels. All texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlytics.llm import blocks
from barlytics.llm.blocks import TextBlocks, decode_varints, encode_varints
from barlytics.llm.text import WHITE_SPACE, Words, utf8
from tests.llm.support import make_documents_df, random_words
from tests.support import assert_rows


@pytest.mark.parametrize(
    "max_fan_in, n_relay_levels, key_bits", [(100, 0, 64), (6, 1, 64), (4, 2, 40)]
)
def test_each_block_receives_global_word_counts(
    spark, tmp_path, monkeypatch, max_fan_in, n_relay_levels, key_bits
):
    monkeypatch.setattr(blocks, "MAX_FAN_IN", max_fan_in)
    texts = [
        " ".join(["everywhere"] * 20 + random_words(40, n, vocabulary=300))
        for n in range(29)
    ] + [" " * 400]
    docs_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", utf8("text").alias("text")
    )
    text_blocks = TextBlocks.pack(docs_df, str(tmp_path / "blocks"), block_bytes=400)

    def get_word_keys(block):
        return Words.of(block["text"], WHITE_SPACE).fingerprints() >> (64 - key_bits)

    def format_totals(block, totals):
        ordered_totals = totals[0][
            np.unique(get_word_keys(block), return_inverse=True)[1]
        ]
        return pa.table(
            {"doc_id": block["doc_id"], "totals": [" ".join(map(str, ordered_totals))]}
        )

    counts_df = text_blocks.count(
        lambda block: np.unique(get_word_keys(block), return_counts=True), key_bits
    )
    assert text_blocks.n_blocks == len(texts)
    assert (
        counts_df._jdf.queryExecution().optimizedPlan().toString().count("CoGroups")
        == n_relay_levels
    )

    word_counts = Counter(" ".join(texts).split())
    expected = [
        (n, " ".join(str(word_counts[word]) for word in text.split()))
        for n, text in enumerate(texts)
    ]
    assert_rows(
        text_blocks.map_with_totals(
            [counts_df], format_totals, "doc_id long, totals string"
        ),
        expected,
    )
    assert_rows(
        counts_df.agg(F.sum("n_distinct"), F.sum("n_counted")),
        [(len(word_counts), word_counts.total())],
    )


def test_varint_encoding_round_trips():
    values = np.array(
        [
            0,
            *(2**bits + offset for bits in range(1, 64) for offset in (-1, 0)),
            2**64 - 1,
        ],
        np.uint64,
    )
    encoded = encode_varints(values, np.array([0, 1, 1, 50, len(values)]))
    assert decode_varints(encoded).tolist() == values.tolist()
    assert decode_varints(encoded[2:3]).tolist() == values[1:50].tolist()
