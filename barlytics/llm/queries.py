"""Queries that run each operator with its standard settings over a full table.

Every function takes a session and a directory of Parquet tables: ``documents`` (``doc_id``, ``text``, ``lang``,
``source``), ``benchmark`` (``item_id``, ``text``), ``embeddings`` (``vec_id``, ``embedding``) and ``pages``
(``page_id``, ``url``, ``html``). Long outputs are hashed to digests, which makes two runs cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import (
    bpe,
    decontamination,
    line_dedup,
    lm_scoring,
    sharding,
    top_k,
    url_filter,
)
from barlytics.llm.jaccard_join import JaccardJoin
from barlytics.llm.language_id import LanguageIdentifier
from barlytics.llm.pii import PersonalDataFinder
from barlytics.llm.pii_patterns import PATTERNS
from barlytics.llm.text import utf8
from barlytics.llm.url_filter import ALLOW, BLOCK, Rule
from barlytics.parallelism import ensure_min_parallelism
from barlytics.sources.tables import read_table

HELD_OUT_FOLD = 2
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return ensure_min_parallelism(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        ),
        "doc_id",
    )


def _is_held_out(n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def _format_spans(spans: Column) -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
    )


def _count_spans_of_kind(spans: Column, kind: str) -> Column:
    return F.array_size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those matched by regex patterns."""
    docs = _read_documents(spark, data_dir)
    spans = F.col("personal_data")
    pattern_spans = F.filter(spans, lambda span: span["by_pattern"])
    annotated_docs = PersonalDataFinder.fit(docs).find(docs)
    return annotated_docs.select(
        "doc_id",
        *(
            _count_spans_of_kind(pattern_spans, kind).alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        _sha256(_format_spans(pattern_spans)).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
        (F.array_size(spans) - F.array_size(pattern_spans))
        .cast("long")
        .alias("n_added"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are boilerplate within its source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs, "source")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k.top_k_by_inner_product(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to host reputation."""
    classified_pages = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, with a digest of the matched item ids."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.sort_array(
        F.array_distinct(
            F.array_compact(F.col("matches.item_id").cast("array<string>"))
        )
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size(item_ids).cast("long").alias("n_items"),
        _sha256(F.concat_ws(",", item_ids)).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    return lm_scoring.score_documents(
        _read_documents(spark, data_dir), trains=~_is_held_out(7)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and their decoded bytes."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), bpe.Vocabulary.load()
    ).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on the labels of three of four folds."""
    identifier = LanguageIdentifier.fit(
        read_table(spark, data_dir, "documents").filter(~_is_held_out(4))
    )
    return identifier.identify(_read_documents(spark, data_dir)).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "misfit",
        "rejected",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity of at least 0.85 on 4-word shingles."""
    return JaccardJoin.of(
        _read_documents(spark, data_dir), n_words=4, threshold=0.85
    ).groups()


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards balanced by row count, and return each one's shard, slot, size and checksum."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(utf8("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
    )
    assignments = sharding.assign_shards(manifest, manifest.columns, N_SHARDS)
    return assignments.selectExpr(
        *manifest.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )
