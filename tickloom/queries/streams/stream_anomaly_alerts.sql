-- uses: running_windows
SELECT delivery, symbol, max_price AS price, avg_price,
       try_cast(deviation::VARCHAR AS DECIMAL(8, 4)) AS pct_deviation, window_end AS event_time
FROM running_windows
WHERE deviation >= 0.03::DOUBLE AND pct_deviation IS NOT NULL
