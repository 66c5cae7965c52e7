-- uses: window_metrics
SELECT symbol, window_start, avg_price, min_price, max_price,
       CASE WHEN peaks AND dips THEN 'both' WHEN peaks THEN 'up' ELSE 'down' END AS direction
FROM (
    SELECT *,
           abs((max_price::DOUBLE - avg_price) / nullif(avg_price, 0)) >= 0.03::DOUBLE AS peaks,
           abs((avg_price - min_price::DOUBLE) / nullif(avg_price, 0)) >= 0.03::DOUBLE AS dips
    FROM window_metrics
)
WHERE peaks OR dips
