SELECT min(id) AS id, event_time::DATE AS trade_date, symbol, price, volume, event_time, count(*) AS copies
FROM stock_ticks
GROUP BY ALL
