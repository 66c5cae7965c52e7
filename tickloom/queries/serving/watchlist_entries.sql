-- The distinct cleaned entries of each watchlist, with the place of their first appearance.
SELECT watchlist_id, upper(regexp_replace(entry, '^\s+|\s+$', '', 'g')) AS symbol, min(place) AS place
FROM (
    SELECT watchlist_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT watchlist_id, string_split(symbols, ',') AS entries FROM watchlists)
)
WHERE symbol <> ''
GROUP BY ALL
