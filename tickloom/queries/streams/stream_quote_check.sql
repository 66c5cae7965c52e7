-- uses: newest_candle_ticks
SELECT q.response_id, q.symbol, q.price AS quote_price, t.id AS tick_id, t.price AS tick_price,
       abs(q.price - t.price) >= 0.03 * t.price AS diverges
FROM newest_candle_ticks q
JOIN candle_responses r ON r.response_id = q.response_id
LEFT JOIN (SELECT * FROM stock_ticks WHERE price > 0) t
    ON t.symbol = q.symbol AND t.event_time > fetched_at - INTERVAL 60 SECOND AND t.event_time <= fetched_at
QUALIFY row_number() OVER (PARTITION BY q.response_id ORDER BY t.event_time DESC, t.id DESC) = 1
