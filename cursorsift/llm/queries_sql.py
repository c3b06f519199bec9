"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

DEDUPLICATED_LINES = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER onward AS last,
        [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM (
        SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13) || chr(160)) AS content
        FROM lines
    )
    WHERE content != ''
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number FROM later
), spans AS (
    SELECT doc_id, min(number)::INT AS first, max(number)::INT AS last
    FROM (
        SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS island
        FROM covered
    )
    GROUP BY doc_id, island
), losses AS (
    SELECT doc_id, list({'first': first, 'last': last} ORDER BY first) AS removed_spans,
        sum(last - first + 1)::BIGINT AS removed_lines
    FROM spans GROUP BY doc_id
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
    coalesce(removed_spans, []) AS removed_spans, coalesce(removed_lines, 0) AS removed_lines
FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN losses USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload,
        unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload)::BIGINT AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * place + 1, 5))::INT + 1]
        FOR place IN range(32)
    ], '') AS payload_digest,
    CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(original, page_id) AS refers_to, url, NULL::VARCHAR AS error
FROM payloads
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
        list_dot_product(asking.vector, offered.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors offered ON asking.vec_id != offered.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""
