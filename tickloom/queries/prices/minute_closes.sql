-- The last price above zero of each symbol and minute.
SELECT symbol, date_trunc('minute', event_time) AS window_start,
       arg_max(price, (event_time, id)) AS close_price, sum(volume)::BIGINT AS total_volume
FROM stock_ticks
WHERE price > 0
GROUP BY ALL
