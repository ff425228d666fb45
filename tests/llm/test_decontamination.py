"""Test benchmark contamination matches against a brute-force search. All texts are synthetic."""

import random
import re

import numpy as np
import pytest

from barlytics.llm.decontamination import (
    decontaminate,
    find_contamination,
    longest_matches,
)
from barlytics.llm.suffix_array import sort_suffixes
from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    random_text,
    random_words,
)
from tests.support import get_executed_plan

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_contaminated_positions(text, item_text, window):
    doc_words = tokenize(text)
    item_words = tokenize(item_text)
    size = min(window, len(item_words))
    item_ngrams = {
        tuple(item_words[start : start + size])
        for start in range(len(item_words) - size + 1)
    }
    starts = [
        start
        for start in range(len(doc_words) - size + 1)
        if tuple(doc_words[start : start + size]) in item_ngrams
    ]
    return {start + offset for start in starts for offset in range(size)}


def make_repetitive_text(count, seed):
    return " ".join(random_words(count, seed, vocabulary=3))


def test_suffixes_are_sorted_up_to_first_separator():
    ids = [*random.Random(1).choices([0, 1, 1, 1, 2, 2, 300], k=2000), *[1] * 100, 0]
    suffixes = [
        ids[start : ids.index(0, start)] for start in sort_suffixes(np.array(ids))
    ]
    assert suffixes == sorted(
        ids[start : ids.index(0, start)] for start in np.flatnonzero(ids)
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"shard_bytes": 500, "part_bytes": 200}],
    ids=["at once", "in pieces"],
)
def test_contamination_matches_brute_force(spark, limits):
    items = [(n, make_repetitive_text(4 + 3 * n, f"item {n}")) for n in range(6)]
    items += [
        (10, "Short, ÉTÉ"),
        (11, None),
        (12, "?!"),
        (13, items[3][1]),
        (None, "no id"),
        (3, "id again"),
        items[1],
    ]
    texts = [make_repetitive_text(5 * n, n) for n in range(25)]
    texts += [
        "a SHORT_ÉtÉ!",
        "short été",
        "ends short",
        "ÉtÉ no id again",
        None,
        "",
        "w1 " * 50,
        texts[9],
    ]
    rows = [*enumerate(texts), (9, texts[9]), (None, texts[8])]
    result_rows = find_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, items, ITEMS_SCHEMA),
        window=6,
        **limits,
    ).collect()

    assert (
        len(result_rows) == len(rows)
        and conflicting_columns_preserved(result_rows)
        and sum(row.n_hit > 0 for row in result_rows) > 15
    )
    for row in result_rows:
        expected = {
            (item_id, position)
            for item_id, item_text in items
            for position in find_contaminated_positions(row.text, item_text, 6)
        }
        assert {
            (match.item_id, position)
            for match in row.matches
            for position in range(match.start, match.end)
        } == expected
        assert (row.n_words, row.n_hit) == (
            len(tokenize(row.text)),
            len({position for _, position in expected}),
        )


def test_longest_matches_are_found_across_shards(spark):
    texts = [make_repetitive_text(60, n) for n in range(20)] + [
        f"x {random_text(45, 'leak')} y",
        None,
    ]
    items = [(1, make_repetitive_text(25, "item")), (2, random_text(50, "leak"))]
    matches_df = longest_matches(
        make_documents_df(spark, enumerate(texts)),
        make_documents_df(spark, items, ITEMS_SCHEMA),
        shard_bytes=500,
    )
    corpus = b" | ".join(b" ".join([b"", *tokenize(text), b""]) for text in texts)
    rows = matches_df.collect()
    assert len(rows) == 25 + 45 and max(row.length for row in rows) == 45
    for row in rows:
        suffix = tokenize(dict(items)[row.item_id])[row.item_start :]
        assert (
            tokenize(texts[row.doc_id])[row.start : row.start + row.length]
            == suffix[: row.length]
        )
        assert (
            row.length == len(suffix)
            or b" ".join([b"", *suffix[: row.length + 1], b""]) not in corpus
        )


def test_long_texts_are_fully_scanned_without_shuffle(spark):
    items_df = make_documents_df(
        spark, [(1, random_text(30, "leak")), (2, "again " * 20_000)], ITEMS_SCHEMA
    )
    long_text = random_text(200_000, 1)
    rows = [
        (1, f"{long_text} {random_text(10, 'leak')}"),
        (2, f"{long_text} {random_text(9, 'leak')}"),
        (3, "again " * 50_000),
        (4, None),
    ]
    clean_df = decontaminate(make_documents_df(spark, rows), items_df)
    assert "Exchange" not in get_executed_plan(clean_df)
    assert (
        sorted(row.doc_id for row in clean_df.collect()) == [2, 4]
        and clean_df.columns == make_documents_df(spark, []).columns
    )


def test_handles_empty_benchmark_or_corpus(spark):
    rows = [(1, "some words")]
    assert (
        decontaminate(
            make_documents_df(spark, rows), make_documents_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_documents_df(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )
