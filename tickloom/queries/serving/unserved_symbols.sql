-- uses: watchlist_entries
WITH watched AS (SELECT symbol, count(*) AS watchlists FROM watchlist_entries GROUP BY ALL),
asked AS (
    SELECT upper(symbol) AS symbol, count(DISTINCT request_id) AS requests, max(requested_at) AS last_requested_at
    FROM history_requests
    GROUP BY 1
)
SELECT symbol, coalesce(watchlists, 0) AS watchlists, coalesce(requests, 0) AS requests, last_requested_at
FROM watched FULL JOIN asked USING (symbol)
WHERE symbol NOT IN (SELECT symbol FROM stock_metrics)
