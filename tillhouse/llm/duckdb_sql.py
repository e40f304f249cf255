"""Brute-force DuckDB SQL versions of two corpus queries, used as reference implementations in tests."""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
        FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id
        WHERE asked.vec_id % 50 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 5"""

REPEATED_PASSAGES = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
    windows AS (
        SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS wording
        FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
    counted AS (SELECT * EXCLUDE (wording), count(wording) OVER (PARTITION BY wording) > 1 AS repeats FROM windows),
    judged AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone FROM counted),
    stretches AS (
        SELECT doc_id, {'start': min(place)::INTEGER, 'end': max(place)::INTEGER + 1} AS span
        FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM judged WHERE gone)
        GROUP BY doc_id, run)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256,
        coalesce((SELECT list(span ORDER BY span) FROM stretches WHERE doc_id = texts.doc_id), []) AS removed_spans
    FROM texts LEFT JOIN judged USING (doc_id)
    GROUP BY texts.doc_id"""
