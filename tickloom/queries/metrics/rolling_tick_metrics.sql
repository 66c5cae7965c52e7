SELECT id, symbol, event_time,
       (sum(price) OVER recent)::DOUBLE / count(*) OVER recent AS avg_price,
       min(price) OVER recent AS min_price, max(price) OVER recent AS max_price,
       (sum(volume) OVER recent)::BIGINT AS total_volume, count(*) OVER recent AS tick_count
FROM stock_ticks
WINDOW recent AS (PARTITION BY symbol ORDER BY epoch_us(event_time) RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW)
