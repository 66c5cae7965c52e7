-- uses: watchlist_entries, latest_metrics
SELECT watchlist_id, symbol, (row_number() OVER (PARTITION BY watchlist_id ORDER BY place))::INTEGER AS row_no,
       window_end, avg_price, min_price, max_price, total_volume
FROM watchlist_entries LEFT JOIN latest_metrics USING (symbol)
