-- uses: stream_metric_revisions, stream_anomaly_alerts
WITH ticks AS (SELECT symbol, window_start, window_end, count(*) AS stored_ticks FROM accepted_ticks GROUP BY ALL),
last_revisions AS (
    SELECT *, count(*) OVER log AS logged
    FROM stream_metric_revisions
    WINDOW log AS (PARTITION BY symbol, window_start)
    QUALIFY delivery = max(delivery) OVER log
),
alerted AS (SELECT symbol, event_time AS window_end, count(*) AS raised FROM stream_anomaly_alerts GROUP BY ALL)
SELECT symbol, ticks.window_start, stored_ticks, coalesce(logged, 0) AS revisions, coalesce(raised, 0) AS alerts,
       avg_price, min_price, max_price, total_volume, tick_count
FROM ticks LEFT JOIN last_revisions USING (symbol, window_end) LEFT JOIN alerted USING (symbol, window_end)
