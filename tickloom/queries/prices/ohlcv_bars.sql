SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_time) AS bar_start,
       arg_min(price, (event_time, id)) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, (event_time, id)) AS close_price, sum(volume)::BIGINT AS total_volume, count(*) AS tick_count,
       sum(price::DOUBLE * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap
FROM stock_ticks
WHERE price > 0
GROUP BY ALL
