WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
positions AS (
    SELECT is_item, id, position, n_words,
           list(word) OVER (PARTITION BY is_item, id ORDER BY position
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position
          FROM texts)
),
windows AS (
    SELECT DISTINCT id AS item_id, ahead AS phrase FROM positions WHERE is_item AND len(ahead) = least(n_words, 10)
),
phrases AS (
    SELECT id, position, ahead[1:length] AS phrase
    FROM positions, (SELECT DISTINCT len(phrase) AS length FROM windows)
    WHERE NOT is_item
),
hits AS (
    SELECT id, CAST(item_id AS VARCHAR) AS item_id, unnest(range(position, position + len(phrase))) AS position
    FROM phrases JOIN windows USING (phrase)
)
SELECT id AS doc_id,
       len(words) AS n_words,
       count(DISTINCT position) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(position) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id, len(words)
