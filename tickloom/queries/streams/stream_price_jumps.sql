-- uses: accepted_ticks
WITH used AS (
    SELECT * FROM accepted_ticks
    WHERE price > 0
    QUALIFY event_time = max(event_time) OVER (PARTITION BY symbol ORDER BY delivery, record_offset)
)
SELECT record_offset, symbol, event_time, price,
       lag(price) OVER (PARTITION BY symbol ORDER BY delivery, record_offset) AS previous_price,
       price::DOUBLE / previous_price::DOUBLE - 1 AS price_change
FROM used
QUALIFY abs(price - previous_price) >= 0.03 * previous_price
