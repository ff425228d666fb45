"""Test automaton scores against the smoothing formula applied per token. All texts are synthetic."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barlytics.llm.lm_scoring import score_documents
from tests.llm.support import make_documents_df, random_words
from tests.support import assert_rows

SCHEMA = "doc_id long, text string, trains boolean"
END_TOKEN = b""


def extract_ngrams(text, order):
    """Return the longest n-gram ending at each token, up to the given order."""
    tokens = (END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN)
    return [tokens[max(0, stop - order) : stop] for stop in range(2, len(tokens) + 1)]


def reference_scores(rows, order, prior):
    training_ngrams = [
        ngram
        for _, text, is_training in rows
        if is_training
        for ngram in extract_ngrams(text, order)
    ]
    counts = Counter(
        ngram[-length:]
        for ngram in training_ngrams
        for length in range(1, len(ngram) + 1)
    )
    context_counts = Counter(
        ngram[-length:-1]
        for ngram in training_ngrams
        for length in range(2, len(ngram) + 1)
    )
    vocabulary_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (len(training_ngrams) + vocabulary_size + 1)
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior
        )

    for doc_id, text, is_training in rows:
        ngrams = extract_ngrams(text, order)
        base_score, score = (
            sum(math.log10(probability(ngram[-length:])) for ngram in ngrams)
            for length in (1, order)
        )
        yield doc_id, not is_training, len(ngrams), sum(
            ngram[-1:] in counts for ngram in ngrams
        ), len(training_ngrams), base_score, score


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_across_blocks(spark, order):
    texts = [" ".join(random_words(7 * n, n, vocabulary=3 + n)) for n in range(40)]
    texts += [
        None,
        "",
        " \t\n",
        "W1 w1\fw2\vw1\rÉ é\u00a0x",
        "a" * 9,
        "a" * 8,
        "a" * 17,
        "a\0",
        "w1 " * 30_000,
    ]
    rows = [(n, text, n % 4 != 1) for n, text in enumerate(texts)]
    rows += [rows[5], rows[6], (None, "only held out", None)]
    scores_df = score_documents(
        make_documents_df(spark, rows, SCHEMA),
        F.col("trains"),
        order,
        3.0,
        block_bytes=4000,
    )
    assert_rows(scores_df, reference_scores(rows, order, 3.0))


def test_word_order_affects_held_out_scores(spark):
    rows = [
        (0, "the cat sat on a mat " * 2000, True),
        (1, "the cat sat on a", False),
        (2, "a sat the on cat", False),
    ]
    _, fluent, shuffled = sorted(
        score_documents(
            make_documents_df(spark, rows, SCHEMA), F.col("trains")
        ).collect()
    )
    assert (
        fluent.score > fluent.base_score == pytest.approx(shuffled.base_score)
        and shuffled.base_score > shuffled.score
    )


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, "a b", False)], [(1, True, 3, 0, 0, 0.0, 0.0)])]
)
def test_handles_empty_training_set(spark, rows, expected):
    assert_rows(
        score_documents(make_documents_df(spark, rows, SCHEMA), F.col("trains")),
        expected,
    )
