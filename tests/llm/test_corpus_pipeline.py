"""Test the pipeline on a synthetic corpus with one injected case for each stage."""

import corpus_pipeline
from barlytics.llm.bpe import Vocabulary
from barlytics.workspace import materialize_as_parquet
from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    make_synthetic_text,
    make_reference_encoder,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(count, seed):
    return make_synthetic_text("ka to mi ra shi no en su", count, seed)


def write_tables(spark, tables_dir, texts, benchmark_items):
    """Write the documents and benchmark tables, with a null lang for every ninth ID and source for every seventh."""
    rows = [
        (
            doc_id,
            text,
            "aa" if doc_id % 9 else None,
            "site" if doc_id % 7 else None,
            len(text or ""),
        )
        for doc_id, text in texts
    ]
    make_documents_df(spark, rows, SCHEMA).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    make_documents_df(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = words(12, "footer")
    leaked_text = words(14, "leak")
    clean_texts = {n: words(80, n) for n in range(60)}
    injected_texts = {
        108: "другой язык совсем " * 20,
        101: None,
        102: "",
        103: clean_texts[1],
        104: f"{clean_texts[2]} kato",
    }
    injected_texts[106] = f"{words(50, 'host')} {leaked_text.upper()}"
    texts = {
        n: f"{text}\n{footer}" if n % 7 else text for n, text in clean_texts.items()
    } | injected_texts
    tables_dir = write_tables(
        spark,
        tmp_path,
        [*texts.items(), (5, texts[5])],
        [(1, leaked_text), (2, footer)],
    )

    docs_df, dropped_ids_by_stage = (
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_as_parquet(stage(spark, docs_df, tables_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage.append(
            {row.doc_id for row in docs_df.collect()}
            - {row.doc_id for row in output_df.collect()}
        )
        docs_df = output_df
    assert dropped_ids_by_stage == [{101, 102, 108}, set(), {103, 104}, {106}]

    rows = docs_df.collect()
    reference_encoder = make_reference_encoder(Vocabulary.load())
    assert conflicting_columns_preserved(rows) and all(
        (row.text, row.n_chars) == (clean_texts[row.doc_id], len(row.text))
        for row in rows
    )
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, tables_dir).collect()
    assert len(encoded_rows) == 61 and all(
        row.lossless and row.token_ids == reference_encoder(clean_texts[row.doc_id])
        for row in encoded_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
