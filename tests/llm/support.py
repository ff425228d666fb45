"""Builders for synthetic documents, and an independent reference tokenizer."""

import random

import tiktoken
from pyspark.sql import functions as F

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "pos",
    "fields",
    "owner",
    "lines",
    "kept",
    "unwanted",
    "digest",
    "block",
    "shuffled",
    "a.b",
)


def add_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def conflicting_columns_preserved(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    """Create a two-partition DataFrame from ``rows``, with an extra column for each of ``CONFLICTING_COLUMNS``."""
    return add_conflicting_columns(
        spark.createDataFrame(
            spark.createDataFrame(list(rows), schema).toArrow(), schema
        ).coalesce(2)
    )


def random_words(count, seed, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count, seed):
    return " ".join(random_words(count, seed))


def make_synthetic_text(syllables, count, seed):
    """Generate a text of ``count`` random words built from ``syllables``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(count)
    )


def make_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
