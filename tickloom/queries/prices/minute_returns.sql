-- Prices are scaled to whole numbers so that equal ratios give equal doubles.
-- uses: minute_closes
SELECT c.symbol, c.window_start, ln((c.close_price * 10000)::DOUBLE / (p.close_price * 10000)::DOUBLE) AS log_return
FROM minute_closes c
JOIN minute_closes p ON p.symbol = c.symbol AND p.window_start = c.window_start - INTERVAL 1 MINUTE
