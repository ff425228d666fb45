"""Brute-force reference implementations of some ``queries``, as DuckDB SQL over views named after the tables."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _ngrams_sql(table: str, key: str, word_pattern: str, length: int) -> str:
    """Build SQL that selects each n-gram of ``length`` words as ``run``, with its ``start`` and ``size``.

    A shorter text with at least one word yields a single n-gram.
    """
    return f"""
        SELECT {key}, start, least(len(words), {length}) AS size, words[start : start + {length - 1}] AS run
        FROM (SELECT {key}, regexp_extract_all({_LOWER_TEXT}, '{word_pattern}') AS words FROM {table}),
            unnest(generate_series(1, greatest(len(words) - {length - 1}, sign(len(words))))) AS starts(start)"""


BOILERPLATE_REMOVAL_SQL = """
    WITH pages AS (
        SELECT *, string_split(text, chr(10)) AS parts, count(*) OVER (PARTITION BY source) AS n_pages FROM documents),
    lines AS (
        SELECT doc_id, source, n_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM pages),
    marked AS (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS n,
            bare != '' AND n >= 5 AND n / n_pages > 0.02::DOUBLE AS goes
        FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines))
    SELECT doc_id, documents.source,
        if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''), NULL) AS text,
        count(line) AS n_lines, count(*) FILTER (goes) AS n_removed
    FROM documents LEFT JOIN marked USING (doc_id)
    GROUP BY 1, 2"""

NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
        FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
        WHERE query.vec_id % 50 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored
    QUALIFY rank <= 5"""

_ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BENCHMARK_OVERLAP_SQL = f"""
    WITH windows AS (SELECT item_id, size, run FROM ({_ngrams_sql("benchmark", "item_id", _ALPHANUMERIC_WORD, 10)})),
    texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '{_ALPHANUMERIC_WORD}') AS words FROM documents),
    runs AS (
        SELECT doc_id, start, words[start : start + size - 1] AS run
        FROM texts, (SELECT DISTINCT size FROM windows), unnest(range(1, len(words) - size + 2)) AS starts(start)),
    hits AS (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word_no FROM runs JOIN windows USING (run))
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word_no) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
        n_hit > 0 AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id"""

_NON_WHITESPACE_WORD = r"[^\x20\x09-\x0D]+"

NEAR_DUPLICATES_SQL = f"""
    WITH RECURSIVE shingles AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS n
        FROM (SELECT DISTINCT doc_id, run FROM ({_ngrams_sql("documents", "doc_id", _NON_WHITESPACE_WORD, 4)}))),
    links AS (
        SELECT one.doc_id, other.doc_id AS partner
        FROM shingles AS one JOIN shingles AS other USING (run)
        GROUP BY 1, 2, one.n, other.n
        HAVING 100 * count(*) >= 85 * (one.n + other.n - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS node FROM documents
        UNION
        SELECT reached.doc_id, partner FROM reached JOIN links ON node = links.doc_id)
    SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(node) AS component_id
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM shingles) USING (doc_id)
    GROUP BY doc_id"""
