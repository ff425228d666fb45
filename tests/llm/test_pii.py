"""Test PII detection. All names, addresses and numbers are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest

from barlytics.llm.pii import PersonalDataFinder
from barlytics.llm.pii_examples import generate_passages
from barlytics.llm.pii_patterns import PATTERNS, find_pattern_spans
from barlytics.llm.semi_crf import OUTSIDE, Example, Lattice, SemiCRF
from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    random_text,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def finder(spark):
    texts = [
        f"{random_text(5, n).replace('w', 'word ')} from 10.0.{n}.7, user{n}@example.com."
        for n in range(20)
    ]
    return PersonalDataFinder.fit(
        make_documents_df(spark, enumerate([*texts, None, "", "1 " * 5000]))
    )


@pytest.fixture
def tiny():
    """Build a random model and a lattice for two passages (four and three tokens), with spans of up to three tokens."""
    rng = np.random.default_rng(5)
    spans = [
        (first, last)
        for first in range(7)
        for last in range(first, 7)
        if last - first < 3 and first // 4 == last // 4
    ]
    lattice = Lattice(
        np.array([0, 4, 7]), *np.array(spans).T, rng.integers(6, size=(len(spans), 2))
    )
    return SemiCRF(rng.normal(size=(6, 3)), rng.normal(size=(3, 3))), lattice, spans


def iter_segmentations(start, stop):
    if start == stop:
        yield []
    for last, label in product(range(start, min(stop, start + 3)), range(3)):
        if label != OUTSIDE or last == start:
            yield from (
                [(start, last, label), *rest]
                for rest in iter_segmentations(last + 1, stop)
            )


def score_segmentation(model, lattice, segments):
    scores = model.segment_scores(lattice)
    labels = [OUTSIDE, *(label for *_, label in segments)]
    return sum(
        scores[last, last - first, label] for first, last, label in segments
    ) + sum(model.transitions[pair] for pair in zip(labels, labels[1:]))


def test_decoding_finds_highest_scoring_segmentation(tiny):
    model, lattice, _ = tiny
    best_segmentations = [
        max(
            iter_segmentations(*span),
            key=lambda segments: score_segmentation(model, lattice, segments),
        )
        for span in ((0, 4), (4, 7))
    ]
    entities = [
        segment
        for segments in best_segmentations
        for segment in segments
        if segment[2] != OUTSIDE
    ]
    assert entities and sorted(model.decode(lattice)) == entities


def test_gradient_matches_finite_differences(tiny):
    model, lattice, spans = tiny
    ground_truth = {
        (0, 4): [(0, 0, OUTSIDE), (1, 2, 2), (3, 3, 1)],
        (4, 7): [(4, 6, 1)],
    }

    def compute_loss():
        scores_by_passage = [
            [
                score_segmentation(model, lattice, segments)
                for segments in iter_segmentations(*passage)
            ]
            for passage in ground_truth
        ]
        return sum(map(np.logaddexp.reduce, scores_by_passage)) - sum(
            score_segmentation(model, lattice, segments)
            for segments in ground_truth.values()
        )

    example = Example(
        lattice,
        np.array([spans.index(span) for span in ((1, 2), (3, 3), (4, 6))]),
        np.array([2, 1, 1]),
    )
    for parameter, gradient in zip(
        (model.weights, model.transitions), model.gradient(example)
    ):
        for index in np.ndindex(parameter.shape):
            loss_before = compute_loss()
            parameter[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - loss_before) / 1e-7, abs=1e-4
            )


def test_linear_time_patterns_match_reference_patterns():
    rng = random.Random(1)
    for alphabet in ("a.@_-1 ", "12.", "04 -", "+1 (.") * 1500:
        text = "".join(rng.choices(alphabet, [3, 2, *[1] * (len(alphabet) - 2)], k=40))
        matches = [
            (kind, match)
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
        ]
        assert find_pattern_spans(text) == [
            (kind, *match.span())
            for kind, match in matches
            if PATTERNS[kind][1](match[0])
        ]
    assert find_pattern_spans("a" * 10**6 + " @ " + "7" * 10**6 + ".1.1.1") == []


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("255.0.00001.9", ["ip"]),
        ("256.1.1.1.1", []),
        ("4111 1111-1111 1111", ["card"]),
        ("4111 1111 1111 1112", []),
        ("378282246310005", []),
        ("+1234567", []),
        ("+12345678", ["phone"]),
        ("+1234567890123456", []),
        ("+10.20.30.40", ["ip", "phone"]),
    ],
)
def test_validators_drop_invalid_matches_without_rescanning(text, kinds):
    assert [span.kind for span in find_pattern_spans(text)] == kinds


def test_held_out_passages_are_segmented_correctly(spark, finder):
    passages = list(generate_passages(400, seed=1))
    rows = finder.find(
        make_documents_df(spark, enumerate(text for text, _ in passages))
    ).collect()
    predicted = {(row.doc_id, *span[:3]) for row in rows for span in row.personal_data}
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(passages) for span in spans
    }
    assert len(predicted & expected) > 0.97 * max(
        len(predicted), len(expected)
    ) and conflicting_columns_preserved(rows)


def test_model_supplements_patterns_and_preserves_clean_text(spark, finder):
    long_text = "nothing to see here " * 150_000
    masked_by_input = {
        "🙂 Ask Dr. Ada Quill or ada@example.org, please": "🙂 Ask Dr. <PERSON> or <EMAIL>, please",
        "call (555) 010-4477 or write to ada [at] example [dot] org today": "call <PHONE> or write to <EMAIL> today",
        "Version 2.0 came out on 2021-03-14 at 10:30.": "Version 2.0 came out on 2021-03-14 at 10:30.",
        "overlap +10.20.30.40 here": "overlap <PHONE> here",
        f"{long_text}4111111111111111": f"{long_text}<CARD>",
        "": "",
        None: None,
    }
    docs_df = make_documents_df(
        spark, [*enumerate(masked_by_input), (0, next(iter(masked_by_input)))]
    )
    expected = [*masked_by_input.values(), next(iter(masked_by_input.values()))]
    assert [row.text for row in finder.mask(docs_df).collect()] == expected
    spans = {
        row.doc_id: row.personal_data
        for row in finder.find(docs_df).drop("text").collect()
    }
    assert (
        spans[0] == [("email", 23, 38, True), ("person", 10, 19, False)]
        and spans[2] == spans[5] == spans[6] == []
    )


def test_masks_entities_at_chunk_boundaries(spark, finder):
    text = "".join(f"call (555) 010-{n:04} or " for n in range(3000))
    assert (
        finder.mask(make_documents_df(spark, [(1, text)])).first().text
        == "call <PHONE> or " * 3000
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert PersonalDataFinder.fit(docs_df, generated=10).find(docs_df).collect() == []
