"""Brute-force DuckDB SQL reference implementations of the corpus queries that have an exact expected result."""

# Requires ``links(a, b)`` with edges in both directions, and assigns a ``component_id`` to each linked ID.
_CONNECTED_COMPONENTS_CTE = """
reach(id, other) AS (SELECT a, a FROM links UNION SELECT id, b FROM reach JOIN links ON other = a),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
"""
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(if(len(w) = 1, w, [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))])) AS shingle
    FROM words
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)
),
{_CONNECTED_COMPONENTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(c.component_id, doc_id) AS component_id,
       coalesce(c.component_id, doc_id) = doc_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components c ON id = doc_id
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v)
    WHERE x.vec_id != y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.93
),
degrees AS (SELECT a AS vec_id, count(*) AS n FROM links GROUP BY a),
{_CONNECTED_COMPONENTS_CTE}
SELECT vec_id, coalesce(n, 0) AS n_links, coalesce(c.component_id, vec_id) AS component_id,
       coalesce(c.component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN degrees USING (vec_id) LEFT JOIN components c ON id = vec_id
"""

URL_VERDICTS = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parsed AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, len(rule_host || rule_path)) AS rule,
       coalesce(arg_max(verdict, len(rule_host || rule_path)), 'allow') AS verdict
FROM parsed LEFT JOIN rules ON suffix('.' || host, '.' || rule_host) AND prefix(path, rule_path)
GROUP BY page_id, host, path
"""

_TERMS = rf"unnest(regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_SEARCH = f"""
WITH postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL
),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY ALL),
norms AS (SELECT doc_id, 25 + 75 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark))
    JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

PAGE_ARCHIVE = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload,
           if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(original = page_id, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""
