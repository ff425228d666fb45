"""Test language identification on synthetic languages and Kneser-Ney smoothing against the recursive formula."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from barlytics.llm import kneser_ney
from barlytics.llm.kneser_ney import (
    ALPHABET_SIZE,
    CharacterModel,
    Symbols,
    cross_entropies,
)
from barlytics.llm.language_id import LanguageIdentifier
from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    make_synthetic_text,
)

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka to mi ra shi no en",
    "bb": "sch ung ei der ich en ra",
    "cc": "eau oi le en é tion ra",
}
UNKNOWN_LANGUAGE_SYLLABLES = {"dd": "wy zcz prz ło ść ie", "ee": "да не ко ст ов"}


def make_labelled_rows(syllables_by_language, rows_per_language, first_id):
    languages = list(syllables_by_language.items()) * rows_per_language
    return [
        (n, make_synthetic_text(syllables, 5 + n % 60, n), lang)
        for n, (lang, syllables) in enumerate(languages, first_id)
    ]


def reference_cross_entropy(training_texts, text, order):
    def extract_ngrams(document):
        padded = "^" * (order - 1) + document + " "
        return [padded[stop - order : stop] for stop in range(order, len(padded) + 1)]

    counts = {
        order: Counter(
            ngram for document in training_texts for ngram in extract_ngrams(document)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        lower_order_prob = probability(ngram[1:])
        n1, n2 = (1 + list(ngram_counts.values()).count(n) for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        smoothed_count = (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        )
        return (
            smoothed_count / sum(context_counts) if context_counts else lower_order_prob
        )

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    edge_case_rows = [
        (None, None, "aa"),
        (1, "123", "digits only"),
        (2, "ka to", None),
        *[(3, "ka to mi", "aa")] * 200,
    ]
    return LanguageIdentifier.fit(
        make_documents_df(
            spark, make_labelled_rows(SYLLABLES, 150, 0) + edge_case_rows, SCHEMA
        ),
        sample_bytes=20_000,
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_cross_entropy_matches_reference(order, monkeypatch):
    monkeypatch.setattr(kneser_ney, "WINDOW_SYMBOLS", 97)
    training_texts = [make_synthetic_text(SYLLABLES["cc"], 30, n) for n in range(4)]
    texts = [make_synthetic_text(SYLLABLES["cc"], 25, "other"), "zy é", "e"]
    model = CharacterModel.fit(Symbols.of(pa.array(training_texts, pa.binary()), order))
    unnormalized_texts = pa.array(
        [f"... {text.upper().replace(' ', ', 12 ')}!" for text in texts], pa.binary()
    )
    expected = [reference_cross_entropy(training_texts, text, order) for text in texts]
    assert cross_entropies([model], Symbols.of(unnormalized_texts, order))[
        :, 0
    ] == pytest.approx(expected, rel=1e-5)


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, identifier):
    rows = identifier.identify(
        make_documents_df(
            spark,
            make_labelled_rows(SYLLABLES | UNKNOWN_LANGUAGE_SYLLABLES, 100, 10_000),
            SCHEMA,
        )
    ).collect()
    known_language_rows = [row for row in rows if row.lang in SYLLABLES]
    assert list(identifier.models) == list(SYLLABLES) and conflicting_columns_preserved(
        rows
    )
    assert (
        sum(
            row.lang_pred == row.lang and row.score > 0.9 and not row.rejected
            for row in known_language_rows
        )
        >= 297
    )
    assert all(
        row.rejected and row.lang_pred in SYLLABLES
        for row in rows
        if row.lang in UNKNOWN_LANGUAGE_SYLLABLES
    )


def test_handles_edge_case_texts(spark, identifier):
    mostly_bb_text = make_synthetic_text(
        SYLLABLES["aa"], 5000, 1
    ) + make_synthetic_text(SYLLABLES["bb"], 450_000, 2)
    docs_df = make_documents_df(
        spark, enumerate([None, "", "12 + 3 = ²", "\u0301", mostly_bb_text])
    )
    rows = sorted(
        identifier.identify(docs_df)
        .select("doc_id", "lang_pred", "score", "rejected")
        .collect()
    )
    assert [row[1:] for row in rows] == [("und", 0.0, True)] * 4 + [("bb", 1.0, False)]
    assert identifier.drop_rejected(docs_df).select("doc_id").collect() == [(4,)]
    assert identifier.identify(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "training, expected",
    [
        ([], ("und", 0.0, False)),
        ([(1, "same text", "zz"), (2, "same text", "yy")], ("yy", 0.5, False)),
    ],
    ids=["no labels", "tie"],
)
def test_rejects_nothing_with_insufficient_training_data(spark, training, expected):
    predictions_df = LanguageIdentifier.fit(
        make_documents_df(spark, training, SCHEMA)
    ).identify(make_documents_df(spark, [(1, "anything")]))
    assert predictions_df.select("lang_pred", "score", "rejected").collect() == [
        expected
    ]
