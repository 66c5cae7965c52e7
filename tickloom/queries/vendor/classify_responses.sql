-- uses: vendor_bars
SELECT r.response_id, r.symbol,
       CASE WHEN http_status IS NULL OR http_status BETWEEN 400 AND 599 THEN 'http_error'
            WHEN reply IS NULL THEN 'malformed'
            WHEN list_contains(json_keys(reply), 'Note') THEN 'rate_limited'
            WHEN list_contains(json_keys(reply), 'Error Message') THEN 'api_error'
            WHEN b.response_id IS NULL THEN 'no_data'
            WHEN bar_time IS NULL OR close_price IS NULL OR volume IS NULL THEN 'bad_candle'
            ELSE 'ok' END AS status
FROM vendor_replies r LEFT JOIN (SELECT * FROM vendor_bars WHERE is_newest) b ON r.response_id = b.response_id
