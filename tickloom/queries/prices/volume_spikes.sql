-- uses: window_metrics
SELECT symbol, window_start, total_volume, count(*) OVER recent AS baseline_windows,
       avg(total_volume) OVER recent AS baseline_volume, total_volume / baseline_volume AS volume_ratio
FROM window_metrics
WINDOW recent AS (
    PARTITION BY symbol ORDER BY window_start
    RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
)
QUALIFY baseline_windows >= 5 AND baseline_volume > 0
    AND total_volume * baseline_windows >= 3 * sum(total_volume) OVER recent
