SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, sum(price)::DOUBLE / count(*) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, sum(volume)::BIGINT AS total_volume, count(*) AS tick_count
FROM (SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start FROM stock_ticks)
GROUP BY ALL
