-- uses: current_metrics
WITH periods AS (
    SELECT *, 'hour' AS grain, date_trunc('hour', window_start) AS period_start FROM current_metrics
    UNION ALL SELECT *, 'day', date_trunc('day', window_start) FROM current_metrics
    UNION ALL SELECT *, 'all', min(window_start) OVER (PARTITION BY symbol) FROM current_metrics
)
SELECT symbol, grain, period_start, count(*) AS windows,
       sum(avg_price * tick_count)::DOUBLE / nullif(sum(tick_count), 0) AS avg_price,
       min(min_price) AS min_price, max(max_price) AS max_price,
       sum(total_volume)::BIGINT AS total_volume, sum(tick_count)::BIGINT AS tick_count
FROM periods
GROUP BY symbol, grain, period_start
