-- uses: latest_metrics, latest_ticks, latest_anomalies, symbol_metrics
SELECT 'cards' AS panel, row_no, symbol, window_end AS shown_time, avg_price AS price, total_volume AS volume,
       min_price, max_price
FROM latest_metrics
UNION ALL BY NAME
SELECT 'ticks' AS panel, row_no, symbol, event_time AS shown_time, price, volume
FROM latest_ticks WHERE row_no <= 20
UNION ALL BY NAME
SELECT 'alerts' AS panel, row_no, symbol, event_time AS shown_time, price, pct_deviation
FROM latest_anomalies WHERE row_no <= 10
UNION ALL BY NAME
SELECT 'chart' AS panel, (count(*) OVER () + 1 - row_no)::INTEGER AS row_no, symbol, window_end AS shown_time,
       avg_price AS price
FROM symbol_metrics
