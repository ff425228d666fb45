"""Test the queries on the sample tables against reference SQL or their expected invariants."""

import hashlib
import zlib

import pytest

from barlytics.llm import queries, queries_sql
from barlytics.llm.__main__ import main
from barlytics.llm.bpe import Vocabulary
from barlytics.llm.pii_patterns import PATTERNS, find_pattern_spans
from tests.llm.support import make_reference_encoder
from tests.support import assert_matches_sql, run_sql

SQL_BY_QUERY = {
    queries.boilerplate_removal: queries_sql.BOILERPLATE_REMOVAL_SQL,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES_SQL,
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def join_with_documents(result, tables):
    documents = run_sql(tables, "FROM documents").df()
    rows = documents.merge(
        result.toPandas(),
        how="outer",
        on="doc_id",
        validate="one_to_one",
        indicator=True,
    )
    assert (rows["_merge"] == "both").all()
    return rows.assign(
        checksum=[zlib.crc32(str(doc_id).encode()) for doc_id in rows.doc_id]
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), tables, SQL_BY_QUERY[query])


def test_personal_data_lists_every_pattern_span(spark, tables):
    rows = join_with_documents(queries.personal_data(spark, tables), tables)
    for row in rows.itertuples():
        pattern_spans = [
            "{}:{}:{}".format(*span) for span in find_pattern_spans(row.text)
        ]
        assert row.base_sha256 == sha256(",".join(pattern_spans)) and set(
            pattern_spans
        ) <= set(row.spans.split(","))
        assert [getattr(row, f"n_{kind}") for kind in PATTERNS] == [
            "".join(pattern_spans).count(kind) for kind in PATTERNS
        ]
    assert rows.n_card.sum() > 0 and (rows.n_added > 0).mean() < 0.005


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, tables
):
    rows = join_with_documents(queries.language_model_scores(spark, tables), tables)
    assert (rows.held_out == (rows.checksum % 7 == 2)).all()
    assert set(rows.train_tokens) == {rows.n_tokens[~rows.held_out].sum()}
    assert rows.score[rows.held_out].sum() > rows.base_score[rows.held_out].sum()


def test_token_digests_match_tiktoken(spark, small_tables):
    reference_encoder = make_reference_encoder(Vocabulary.load())
    for row in join_with_documents(
        queries.token_round_trip(spark, small_tables), small_tables
    ).itertuples():
        token_ids = reference_encoder(row.text)
        assert (row.n_tokens, row.ids_sha256) == (
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
        )
        assert row.decoded_sha256 == sha256(row.text)


def test_language_predictions_are_accurate_on_held_out_documents(spark, tables):
    rows = join_with_documents(queries.document_languages(spark, tables), tables)
    assert (rows.held_out == (rows.checksum % 4 == 2)).all() and rows.score.between(
        0, 1
    ).all()
    assert (rows.lang_pred == rows.lang)[
        rows.held_out
    ].mean() > 0.98 and rows.rejected.mean() < 0.01


def test_shards_are_balanced_with_contiguous_slots(spark, tables):
    rows = join_with_documents(queries.shuffled_shards(spark, tables), tables)
    assert sorted(zip(rows.slot, rows.shard)) == [
        divmod(n, 40) for n in range(len(rows))
    ]
    sizes_and_checksums = [
        (len(text.encode()) + 16, zlib.crc32(text.encode())) for text in rows.text
    ]
    assert list(zip(rows["size"], rows.text_crc32)) == sizes_and_checksums


def test_cli_classifies_every_page(spark, small_tables, tmp_path):
    main(["url_verdicts", "--tables", small_tables, "--output", f"{tmp_path}/verdicts"])
    rows = spark.read.parquet(f"{tmp_path}/verdicts").collect()
    assert sorted(row.page_id for row in rows) == sorted(
        run_sql(small_tables, "FROM pages").df().page_id
    )
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    for row in rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.distrust - row.trust > 0.5 else "allow"
        )
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
