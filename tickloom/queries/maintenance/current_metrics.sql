SELECT symbol, window_start, window_end, id, avg_price, min_price, max_price, total_volume, tick_count,
       count(*) OVER revisions AS revisions
FROM stock_metrics
WINDOW revisions AS (PARTITION BY symbol, window_start)
QUALIFY id = max(id) OVER revisions
