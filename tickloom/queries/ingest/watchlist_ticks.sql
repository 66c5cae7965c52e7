SELECT id, symbol, price, volume, event_time
FROM stock_ticks
WHERE symbol IN ('VORLAN', 'KELDRO', 'YORBEL.B', 'NOSUCH')
