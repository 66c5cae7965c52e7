WITH paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS pause FROM stock_ticks
),
chained AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 SECOND) OVER (PARTITION BY symbol ORDER BY event_time) AS burst
    FROM paused
)
SELECT symbol, min(event_time) AS first_time, max(event_time) AS last_time, min(price) AS min_price,
       max(price) AS max_price, sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
FROM chained
GROUP BY symbol, burst
