"""DuckDB reference queries that the tests compare with the output of the corpus jobs. They are not meant to scale."""

_ASCII_LOWER_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS_SQL = (
    rf"regexp_extract_all({_ASCII_LOWER_SQL.format('text')}, '[^\x20\x09-\x0D]+')"
)
_ALPHANUMERIC_TOKENS_SQL = rf"regexp_extract_all({_ASCII_LOWER_SQL.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAREST_VECTORS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
  FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
  SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
  FROM vectors q JOIN vectors v ON q.vec_id % 20 = 0 AND v.vec_id != q.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_TOKENS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
  SELECT item_id, size, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
  FROM items
  WHERE size > 0
),
runs AS (
  SELECT
    doc_id,
    unnest(range(1, len(words) - size + 2)) AS start,
    unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
  FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
  FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM runs JOIN windows USING (phrase))
  GROUP BY doc_id
)
SELECT
  doc_id,
  len(words) AS n_words,
  coalesce(hits.n_hit, 0) AS n_hit,
  coalesce(len(item_ids), 0) AS n_items,
  sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
  item_ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_TOKENS_SQL} AS words FROM documents),
shingles AS (
  SELECT DISTINCT doc_id, unnest([words[i : i + 2] FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
  FROM docs
  WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
  SELECT a, b
  FROM (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle)
    WHERE x.doc_id != y.doc_id
    GROUP BY a, b
  )
  JOIN sizes x ON x.doc_id = a
  JOIN sizes y ON y.doc_id = b
  WHERE 100 * shared >= 90 * (x.size + y.size - shared)
),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM docs
  UNION
  SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT
  doc_id,
  size AS n_shingles,
  (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""
