-- Each window after each delivery that added to it.
-- The mean is rounded in whole numbers, because dividing decimals would give a double.
-- uses: delivered_ticks
WITH totals AS (
    SELECT DISTINCT delivery, symbol, window_start, window_end, sum(price) OVER so_far AS price_sum,
           min(price) OVER so_far AS min_price, max(price) OVER so_far AS max_price,
           (sum(volume) OVER so_far)::BIGINT AS total_volume, count(*) OVER so_far AS tick_count
    FROM delivered_ticks
    WHERE NOT is_late
    WINDOW so_far AS (PARTITION BY symbol, window_start ORDER BY delivery)
)
SELECT *, price_sum::DOUBLE / tick_count AS mean, abs((max_price::DOUBLE - mean) / nullif(mean, 0)) AS deviation,
       (sign(price_sum) * (((abs(price_sum) * 20000)::BIGINT + tick_count) // (2 * tick_count)) * 0.0001)
           ::DECIMAL(12, 4) AS avg_price
FROM totals
