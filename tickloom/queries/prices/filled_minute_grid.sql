-- uses: minute_closes
WITH grid AS (
    SELECT symbol, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS minute_start
    FROM minute_closes
    GROUP BY symbol, window_start::DATE
)
SELECT g.symbol, minute_start AS window_start, close_price,
       date_diff('minute', c.window_start, minute_start)::INTEGER AS stale_minutes,
       CASE WHEN c.window_start = minute_start THEN c.total_volume ELSE 0 END AS total_volume
FROM grid g ASOF JOIN minute_closes c ON g.symbol = c.symbol AND minute_start >= c.window_start
