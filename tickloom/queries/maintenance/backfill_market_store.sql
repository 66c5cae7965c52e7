-- The mean is rounded in whole numbers, because dividing decimals would give a double.
-- uses: complete_windows
SELECT symbol, window_start, window_end,
       (sign(price_sum) * (((abs(price_sum) * 20000)::BIGINT + tick_count) // (2 * tick_count)) * 0.0001)
           ::DECIMAL(12, 4) AS avg_price,
       min_price, max_price, total_volume, tick_count,
       CASE WHEN deviation >= 0.03::DOUBLE THEN try_cast(deviation::VARCHAR AS DECIMAL(8, 4)) END AS pct_deviation
FROM complete_windows
