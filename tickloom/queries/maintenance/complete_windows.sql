-- The windows of all accepted ticks, with no lateness rule.
-- uses: accepted_ticks
SELECT symbol, window_start, window_end, sum(price) AS price_sum, min(price) AS min_price, max(price) AS max_price,
       sum(volume)::BIGINT AS total_volume, count(*) AS tick_count, price_sum::DOUBLE / tick_count AS mean,
       abs((max_price::DOUBLE - mean) / nullif(mean, 0)) AS deviation
FROM accepted_ticks
GROUP BY symbol, window_start, window_end
