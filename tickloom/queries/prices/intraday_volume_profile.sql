WITH local_ticks AS (
    SELECT symbol, volume, timezone('America/New_York', timezone('UTC', event_time)) AS local_time
    FROM stock_ticks
    WHERE volume > 0
),
shares AS (
    SELECT symbol, volume, (hour(local_time) * 60 + minute(local_time) // 30 * 30)::INTEGER AS slot_minute,
           volume / sum(volume) OVER (PARTITION BY symbol, local_time::DATE)
           / count(DISTINCT local_time::DATE) OVER (PARTITION BY symbol) AS share
    FROM local_ticks
)
SELECT symbol, slot_minute, sum(volume)::BIGINT AS total_volume, sum(share) AS mean_share,
       sum(sum(share)) OVER (PARTITION BY symbol ORDER BY slot_minute) AS cumulative_share
FROM shares
GROUP BY symbol, slot_minute
