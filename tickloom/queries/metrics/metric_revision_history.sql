SELECT id, symbol, window_start,
       (row_number() OVER revisions)::INTEGER AS revision_no,
       created_at AS valid_from,
       lead(created_at) OVER revisions AS valid_to,
       lead(id) OVER revisions IS NULL AS is_current,
       CASE WHEN row_number() OVER revisions = 1 THEN 'first'
            WHEN lag(measures) OVER revisions = measures THEN 'repeat'
            WHEN tick_count > lag(tick_count) OVER revisions THEN 'grown'
            ELSE 'reset' END AS change_kind
FROM (SELECT *, struct_pack(avg_price, min_price, max_price, total_volume, tick_count) AS measures FROM stock_metrics)
WINDOW revisions AS (PARTITION BY symbol, window_start ORDER BY id)
