WITH positions AS (
    SELECT event_time, count(*) AS ticks, sum(count(*)) OVER (ORDER BY event_time) AS ticks_so_far
    FROM stock_ticks
    GROUP BY event_time
),
pairs AS (
    SELECT symbol, lag(event_time) OVER (PARTITION BY symbol, event_time::DATE ORDER BY event_time) AS gap_start,
           event_time AS gap_end
    FROM stock_ticks
)
SELECT pairs.*, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       (e.ticks_so_far - e.ticks - s.ticks_so_far)::BIGINT AS other_ticks
FROM pairs JOIN positions s ON s.event_time = gap_start JOIN positions e ON e.event_time = gap_end
WHERE gap_end > gap_start + INTERVAL 5 MINUTE
