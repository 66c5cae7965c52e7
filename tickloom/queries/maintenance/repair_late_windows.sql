-- uses: complete_windows, delivered_ticks
WITH streamed AS (
    SELECT symbol, window_start, count(*) FILTER (is_late) AS dropped_ticks,
           (sum(price) FILTER (NOT is_late))::DOUBLE / count(*) FILTER (NOT is_late) AS kept_mean,
           (max(price) FILTER (NOT is_late))::DOUBLE AS kept_peak
    FROM delivered_ticks
    GROUP BY ALL
)
SELECT symbol, window_start, dropped_ticks, mean AS avg_price, min_price, max_price, total_volume, tick_count,
       coalesce(abs((kept_peak - kept_mean) / nullif(kept_mean, 0)) >= 0.03::DOUBLE, false) AS was_anomaly,
       coalesce(deviation >= 0.03::DOUBLE, false) AS is_anomaly
FROM streamed JOIN complete_windows USING (symbol, window_start)
WHERE dropped_ticks > 0
