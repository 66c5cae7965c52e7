SELECT symbol,
       date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       sum(price)::DOUBLE / count(*) AS avg_price,
       min(price) AS min_price, max(price) AS max_price,
       sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
FROM stock_ticks
GROUP BY ALL
