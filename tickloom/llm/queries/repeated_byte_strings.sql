WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
),
bytes AS (
    SELECT doc_id, position, digits[2 * position + 1 : 2 * position + 100] AS string
    FROM (SELECT doc_id, digits, unnest(range(n_bytes)) AS position FROM texts)
),
starts AS (
    SELECT doc_id, position, string[1:2] AS byte,
           len(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS starts_repeat
    FROM bytes
),
covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS is_removed
    FROM starts
),
runs AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY position) AS starts_span
    FROM covered
)
SELECT doc_id, n_bytes,
       count(*) FILTER (is_removed) AS n_removed,
       count(*) FILTER (starts_span) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY position) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id, n_bytes
