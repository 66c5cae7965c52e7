-- uses: delivered_ticks
SELECT symbol, window_start, window_end, sum(price)::DOUBLE / count(*) AS avg_price, min(price) AS min_price,
       max(price) AS max_price, sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
FROM delivered_ticks
WHERE NOT is_late AND window_end <= (SELECT max(event_time) FROM accepted_ticks) - INTERVAL 2 MINUTE
GROUP BY ALL
