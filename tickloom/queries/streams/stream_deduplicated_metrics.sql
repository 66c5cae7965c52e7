-- uses: delivered_ticks
SELECT symbol, window_start, sum(price)::DOUBLE / count(*) AS avg_price, min(price) AS min_price,
       max(price) AS max_price, sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
FROM (SELECT DISTINCT symbol, price, volume, event_time, window_start FROM delivered_ticks WHERE NOT is_late)
GROUP BY ALL
