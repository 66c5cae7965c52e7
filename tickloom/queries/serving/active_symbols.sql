SELECT (row_number() OVER (ORDER BY symbol))::INTEGER AS row_no, symbol
FROM (SELECT DISTINCT symbol FROM stock_metrics)
