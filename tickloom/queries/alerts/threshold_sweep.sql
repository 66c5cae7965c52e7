WITH grid AS (
    SELECT window_minutes, unnest([0.01, 0.02, 0.03, 0.05, 0.10])::DECIMAL(8, 4) AS threshold
    FROM (SELECT unnest([1, 5, 15, 60]) AS window_minutes)
),
windows AS (
    SELECT window_minutes, symbol, sum(price)::DOUBLE / count(*) AS mean, max(price)::DOUBLE AS peak
    FROM (SELECT *, unnest([1, 5, 15, 60]) AS window_minutes FROM stock_ticks)
    GROUP BY window_minutes, symbol, date_trunc('hour', event_time), minute(event_time) // window_minutes
),
judged AS (
    SELECT *, abs((peak - mean) / nullif(mean, 0)) >= threshold::DOUBLE AS fires
    FROM grid LEFT JOIN windows USING (window_minutes)
)
SELECT window_minutes, threshold, count(symbol) AS windows, count(*) FILTER (fires) AS alerts,
       count(DISTINCT symbol) FILTER (fires) AS alerted_symbols
FROM judged
GROUP BY ALL
