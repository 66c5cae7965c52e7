SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY window_end DESC, id DESC))::INTEGER AS row_no,
       id AS metric_id, window_end, avg_price, tick_count
FROM (SELECT DISTINCT * FROM history_requests) r
JOIN stock_metrics m ON m.symbol = upper(r.symbol) AND m.created_at <= r.requested_at
QUALIFY row_no <= coalesce(row_limit, 30)
