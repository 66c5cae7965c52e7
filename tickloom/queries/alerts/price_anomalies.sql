-- uses: window_metrics
SELECT symbol, max_price AS price, avg_price,
       abs((max_price::DOUBLE - avg_price) / nullif(avg_price, 0)) AS pct_deviation,
       window_end AS event_time
FROM window_metrics
WHERE pct_deviation >= 0.03::DOUBLE
