WITH last_revisions AS (
    SELECT * FROM stock_metrics QUALIFY id = max(id) OVER (PARTITION BY symbol, window_start)
)
SELECT date_trunc('hour', window_start) AS hour_start, wait_seconds,
       count(*) AS windows,
       count(*) FILTER (created_at <= window_end + to_seconds(wait_seconds)) AS final_windows,
       final_windows / windows AS final_share
FROM (SELECT *, unnest([0, 10, 30, 60, 120, 300]) AS wait_seconds FROM last_revisions WHERE created_at IS NOT NULL)
GROUP BY 1, 2
