WITH alerted AS (
    SELECT symbol, event_time, count(*) AS alerts, min(id) AS first_id, max(pct_deviation) AS peak_deviation
    FROM stock_anomalies
    GROUP BY ALL
),
last_revisions AS (
    SELECT id, symbol, window_end AS event_time,
           abs((max_price::DOUBLE - avg_price::DOUBLE) / nullif(avg_price::DOUBLE, 0)) AS final_deviation
    FROM stock_metrics
    QUALIFY id = max(id) OVER (PARTITION BY symbol, window_end)
)
SELECT alerted.*, final_deviation,
       CASE WHEN id IS NULL THEN 'no_metrics'
            WHEN final_deviation >= 0.03::DOUBLE THEN 'confirmed'
            ELSE 'faded' END AS outcome
FROM alerted LEFT JOIN last_revisions USING (symbol, event_time)
