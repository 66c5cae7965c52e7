-- uses: price_anomalies
WITH paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS pause
    FROM price_anomalies
),
chained AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE) OVER (PARTITION BY symbol ORDER BY event_time) AS episode
    FROM paused
)
SELECT symbol, min(event_time) AS first_alert, max(event_time) AS last_alert, count(*) AS alerts,
       max(pct_deviation) AS peak_deviation, max(price) AS peak_price
FROM chained
GROUP BY symbol, episode
