"""Test near-duplicate groups against a brute-force pairwise comparison. All texts are synthetic."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barlytics.llm import partenum
from barlytics.llm.components import connected_components
from barlytics.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from barlytics.llm.partenum import ShingleSets, Signatures
from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    random_text,
    random_words,
)
from tests.support import assert_rows


def shingles(text, n_words):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets, threshold):
    pairs = combinations(range(len(shingle_sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]


def brute_force_groups(rows, n_words, threshold):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text, n_words) for _, text in rows]
    labels = {doc_id: doc_id for doc_id in ids}
    for a, b in find_similar_pairs(shingle_sets, threshold):
        if None not in (ids[a], ids[b]):
            merged_labels = {labels[ids[a]], labels[ids[b]]}
            labels = {
                doc_id: min(merged_labels) if label in merged_labels else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in zip(ids, shingle_sets)
    ]


def make_near_duplicate_texts(seed, lengths, n_variants):
    """Generate text variants by successive small edits, so many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for length in lengths:
        variants = [random_words(length, rng.random())]
        for _ in range(n_variants):
            words = list(rng.choice([variants[0], *variants[-2:]]))
            for _ in range(rng.randint(1, 1 + length // 50)):
                position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[position : position + rng.randrange(3)] = random_words(
                    rng.randrange(3), rng.random()
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return texts


def get_lookup_keys(texts, n_words, threshold):
    signatures = Signatures.of(
        ShingleSets.of(pa.array(texts, pa.binary()), n_words), threshold
    )
    _, inverse_indices, counts = np.unique(
        signatures.values, return_inverse=True, return_counts=True
    )
    values, text_indices = signatures.rarest_shared(counts[inverse_indices])
    return [set(values[text_indices == index]) for index in range(len(texts))]


@pytest.mark.parametrize(
    "n_words, threshold", [(4, "0.85"), (5, "0.8"), (1, "0.5"), (2, "0.95"), (3, "1")]
)
def test_every_similar_pair_shares_a_lookup_signature(n_words, threshold):
    texts = make_near_duplicate_texts(n_words, [*range(1, 40, 2), 57, 86, 130, 195], 12)
    lookup_keys = get_lookup_keys(texts, n_words, Fraction(threshold))
    pairs = find_similar_pairs(
        [shingles(text, n_words) for text in texts], Fraction(threshold)
    )
    assert pairs and all(lookup_keys[a] & lookup_keys[b] for a, b in pairs)


def test_lookup_keys_are_independent_of_batch_size(monkeypatch):
    texts = ["", *make_near_duplicate_texts(5, [3, 30, 150], 10), " "]
    expected = get_lookup_keys(texts, 5, Fraction(4, 5))
    monkeypatch.setattr(partenum, "BYTES_AT_ONCE", 400)
    monkeypatch.setattr(partenum, "SHINGLES_AT_ONCE", 60)
    assert any(expected) and get_lookup_keys(texts, 5, Fraction(4, 5)) == expected


def test_shared_passage_alone_produces_no_lookup_keys():
    texts = [
        f"{random_text(100, seed)} {random_text(60, 'passage')}" for seed in range(200)
    ]
    assert not any(get_lookup_keys(texts, 5, Fraction(4, 5)))


@pytest.mark.parametrize("slice_bytes", [1500, 1 << 20])
def test_groups_match_brute_force(spark, slice_bytes):
    base_words = random_words(23, "tie")
    texts = [
        *make_near_duplicate_texts(1, [3, 9, 30, 31, 64, 150], 14),
        *make_near_duplicate_texts(2, [70], 90),
        *(
            f"{random_text(40, 'passage')} {random_text(length, length)}"
            for length in range(1, 12)
        ),
        *[" ".join(base_words), " ".join(base_words[:20]), " ".join(base_words[4:])],
        *["same  TEXT\tagain"] * 60,
        *["same text again", "É", "é", None, None, "", " \n", "a\0b", "a\0c"],
        *[random_text(60_000, "long"), random_text(59_000, "long")],
    ]
    ids = random.Random(3).sample(range(-1000, 1000), len(texts))
    rows = [
        *zip(ids, texts),
        (ids[0], texts[0]),
        (ids[1], "é"),
        (None, "same text again"),
    ]
    join = JaccardJoin.of(
        make_documents_df(spark, rows),
        4,
        0.85,
        block_bytes=20_000,
        slice_bytes=slice_bytes,
    )
    assert_rows(join.groups(), brute_force_groups(rows, 4, Fraction("0.85")))


def test_similar_pairs_and_exact_duplicates_match_brute_force(spark):
    texts = make_near_duplicate_texts(4, [20, 64, 150], 25)
    shingle_sets = [shingles(text, 5) for text in texts * 2]
    join = JaccardJoin.of(
        make_documents_df(spark, [*enumerate(texts * 2), *[(0, texts[0])] * 50]),
        slice_bytes=3000,
    )
    duplicates = {
        doc_id: shingle_sets.index(shingle_set)
        for doc_id, shingle_set in enumerate(shingle_sets)
        if shingle_sets.index(shingle_set) < doc_id
    }
    pairs = [
        (a, b)
        for a, b in find_similar_pairs(shingle_sets, Fraction("0.8"))
        if a not in duplicates and b not in duplicates
    ]
    assert_rows(join.copies, duplicates.items())
    assert_rows(
        join.pairs(),
        [
            (
                a,
                b,
                len(shingle_sets[a] & shingle_sets[b])
                / len(shingle_sets[a] | shingle_sets[b]),
            )
            for a, b in pairs
        ],
    )


def test_deduplication_keeps_min_id_per_group(spark):
    rows = [
        (7, random_text(100, 1)),
        (3, random_text(99, 1)),
        (5, random_text(70, 1)),
        (1, None),
        (2, None),
        (None, random_text(100, 1)),
    ]
    deduplicated_rows = drop_near_duplicates(make_documents_df(spark, rows)).collect()
    assert {row.doc_id for row in deduplicated_rows} == {
        3,
        5,
        1,
        2,
        None,
    } and conflicting_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin.of(make_documents_df(spark, [])).groups().collect() == []


def test_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges = [*zip(nodes, nodes[1:]), (100, 101), (101, 100), (200, 200), (None, 5)]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_rows(components_df, [(node, 0) for node in range(1, 60)] + [(101, 100)])
