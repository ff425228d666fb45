"""Corpus pipeline: language filtering, boilerplate removal, near-deduplication, decontamination and tokenization.

Each stage takes a session, the previous stage's output and the folder of Parquet tables. All stages except the last
preserve their input columns, including extra columns of any name.

Every stage processes texts without truncation and returns empty output for empty input. The first stage drops null or
empty texts; later stages keep them. A null ``lang`` only excludes a document from training, and null ``source`` values
are treated as one source. Deduplication never drops a row with a null ``doc_id``, and treats rows that share a
``doc_id`` as one document, so they are kept or dropped together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm.bpe import Vocabulary, round_trip
from barlytics.llm.decontamination import decontaminate
from barlytics.llm.jaccard_join import drop_near_duplicates
from barlytics.llm.language_id import LanguageIdentifier
from barlytics.llm.line_dedup import remove_boilerplate
from barlytics.llm.text import utf8
from barlytics.sources.tables import read_table
from barlytics.workspace import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from the ``lang`` labels."""
    return LanguageIdentifier.fit(docs).drop_rejected(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines within each ``source`` and update ``n_chars``. No documents are dropped."""
    passthrough = F.struct("*").withField("text", F.lit(None).cast("string"))
    stripped_df = remove_boilerplate(
        docs.select("doc_id", "source", "text", passthrough.alias("row")), "source"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return stripped_df.select(updated_row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per connected component of near duplicates (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and token count. ``lossless`` is true if they decode back to its text."""
    encoded_df = round_trip(
        docs.select("doc_id", "lang", "source", "text"), Vocabulary.load()
    )
    derived_cols = {
        "n_tokens": F.array_size("token_ids").cast("long"),
        "lossless": F.col("decoded") == utf8("text"),
    }
    return encoded_df.withColumns(derived_cols).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
