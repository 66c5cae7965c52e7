WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS length
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
starts AS (
    SELECT doc_id, position, word, length = 50 AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS starts_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS is_removed
    FROM starts
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
