"""DuckDB reference implementations, used in tests, of the corpus queries expressible in SQL."""

TOP_INNER_PRODUCTS = """
WITH quantised AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM quantised WHERE vec_id % 20 = 0) q
    JOIN quantised v ON v.vec_id <> q.vec_id
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id,
       score
FROM scored
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, len(shingles) AS n_shingles, shingles
    FROM (
        SELECT doc_id, list_distinct([
            array_to_string(words[i + 1 : i + 5], ' ')
            FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
        FROM worded)
), elements AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM elements a JOIN elements b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM sets
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
), counted AS (
    SELECT one AS doc_id, count(*) AS partners FROM links WHERE one <> other GROUP BY one
)
SELECT doc_id, n_shingles, min(member) AS component_id, coalesce(partners, 0) AS n_links
FROM sets JOIN reached USING (doc_id) LEFT JOIN counted USING (doc_id)
GROUP BY ALL
"""
