"""DuckDB reference SQL for testing the queries of the same names. The statements read the tables as views."""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 3, 1) + 1), lambda i: array_to_string(words[i:i + 3], ' '))
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

DEDUPLICATED_LINE_DIGESTS_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 20 AND n_docs >= 3 AND doc_id < keeper AS dropped
    FROM keyed JOIN (
        SELECT line_key, count(DISTINCT doc_id) AS n_docs, max(doc_id) AS keeper FROM keyed GROUP BY line_key
    ) USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

INFILLING_ROUND_TRIP_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units, len(units) AS n,
           list_transform([1, 9, 17, 25], lambda i: ('0x' || sha256('42:' || doc_id)[i:i + 7])::BIGINT) AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           coalesce(array_to_string(units[1:a], ''), '') AS head,
           coalesce(array_to_string(units[a + 1:b], ''), '') AS middle,
           coalesce(array_to_string(units[b + 1:], ''), '') AS tail,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, IF(form = 'plain', NULL, length(head)) AS prefix_chars,
       IF(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""
