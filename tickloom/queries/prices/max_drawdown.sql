-- uses: minute_closes
WITH falls AS (
    SELECT symbol, window_start AS trough_time, close_price AS trough_price,
           max(close_price) OVER (PARTITION BY symbol ORDER BY window_start) AS peak_price,
           1 - (trough_price * 10000)::DOUBLE / (peak_price * 10000)::DOUBLE AS drawdown
    FROM minute_closes
),
deepest AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, trough_time) = 1)
SELECT symbol, drawdown, min(window_start) FILTER (close_price = peak_price) AS peak_time, peak_price,
       trough_time, trough_price,
       min(window_start) FILTER (window_start > trough_time AND close_price >= peak_price) AS recovery_time
FROM deepest JOIN minute_closes USING (symbol)
GROUP BY ALL
