-- uses: price_anomalies, minute_closes
SELECT w.window_start, count(*) AS symbols, sum(w.total_volume)::BIGINT AS total_volume, count(a.symbol) AS alerting,
       count(*) FILTER (c.close_price > p.close_price) AS advancing,
       count(*) FILTER (c.close_price < p.close_price) AS declining,
       count(*) FILTER (c.close_price = p.close_price) AS unchanged,
       avg(c.close_price::DOUBLE / p.close_price::DOUBLE) AS mean_ratio
FROM window_metrics w
LEFT JOIN price_anomalies a ON a.symbol = w.symbol AND a.event_time = w.window_end
LEFT JOIN minute_closes c ON c.symbol = w.symbol AND c.window_start = w.window_start
LEFT JOIN minute_closes p ON p.symbol = w.symbol AND p.window_start = w.window_start - INTERVAL 1 MINUTE
GROUP BY w.window_start
