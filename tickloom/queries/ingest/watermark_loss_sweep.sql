-- uses: accepted_ticks
WITH delays AS (SELECT unnest([0, 30, 60, 120, 300, 900, 3600]) AS delay_seconds),
seen AS (
    SELECT *, max(event_time) OVER (ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM accepted_ticks
),
judged AS (
    SELECT *, window_end <= newest - to_seconds(delay_seconds) AS is_lost
    FROM (SELECT *, unnest((SELECT list(delay_seconds) FROM delays)) AS delay_seconds FROM seen)
),
losses AS (
    SELECT delay_seconds, count(*) AS ticks, count(*) FILTER (is_lost) AS lost, sum(volume) FILTER (is_lost) AS volume
    FROM judged
    GROUP BY delay_seconds, symbol, window_start
)
SELECT delay_seconds,
       coalesce(sum(lost), 0)::BIGINT AS lost_ticks,
       coalesce(sum(volume), 0)::BIGINT AS lost_volume,
       count(*) FILTER (lost > 0) AS damaged_windows,
       count(*) FILTER (lost = ticks) AS lost_windows
FROM delays LEFT JOIN losses USING (delay_seconds)
GROUP BY ALL
