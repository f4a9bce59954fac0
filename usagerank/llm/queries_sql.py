"""Brute-force reference implementations of four corpus queries in DuckDB SQL."""

# Computes each node's degree and connected component. Expects links(id, other) in both directions.
_COMPONENTS_SQL = """
reach(id, other) AS (
    SELECT id, other FROM links
    UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
),
groups AS (
    SELECT id, n_links, component_id
    FROM (SELECT id, count(*) AS n_links FROM links GROUP BY id)
    JOIN (SELECT id, min(other) AS component_id FROM reach GROUP BY id) USING (id)
)"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),{_COMPONENTS_SQL}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(g.component_id, vec_id) AS component_id,
       coalesce(g.component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN groups g ON id = vec_id
"""

JACCARD_COMPONENTS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT id, unnest(list_transform(
        range(1, greatest(len(w) - 2, 1) + 1), lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2])
    )) AS shingle
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
links AS (
    SELECT shared.id, other
    FROM (
        SELECT a.id, b.id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.id <> b.id GROUP BY ALL
    ) shared
    JOIN sizes a ON a.id = shared.id JOIN sizes b ON b.id = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)
),{_COMPONENTS_SQL}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(g.component_id, doc_id) AS component_id,
       coalesce(g.component_id, doc_id) = doc_id AS kept
FROM documents LEFT JOIN sizes s ON s.id = doc_id LEFT JOIN groups g ON g.id = doc_id
"""

_WORDS = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_HITS = f"""
WITH items AS (SELECT item_id, {_WORDS} AS w, least(len(w), 10) AS size FROM benchmark),
texts AS (SELECT doc_id, {_WORDS} AS w FROM documents),
windows AS (
    SELECT DISTINCT item_id, size, array_to_string(w[i : i + size - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(w) - size + 2)) places(i) WHERE size > 0
),
following AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS w
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts)
),
phrases AS (
    SELECT doc_id, place, array_to_string(w[1 : size], ' ') AS phrase
    FROM following JOIN (SELECT DISTINCT size FROM windows) ON size <= len(w)
),
hits AS (
    SELECT doc_id, count(DISTINCT covered) AS n_hit, list(DISTINCT item_id::VARCHAR) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS covered
        FROM phrases JOIN windows USING (phrase)
    ) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(list_count(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(ids), ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

TOP_INNER_PRODUCTS = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector)
    WHERE q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""
