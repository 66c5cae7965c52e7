SELECT id, symbol, time_bucket(INTERVAL 15 MINUTE, event_time) AS bucket_start, event_time, price
FROM stock_ticks
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY event_time, id),
    row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY event_time DESC, id DESC),
    row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY price, event_time, id),
    row_number() OVER (PARTITION BY symbol, bucket_start ORDER BY price DESC, event_time, id)
)
