-- uses: running_windows
SELECT delivery, symbol, window_start, window_end, avg_price, min_price, max_price, total_volume, tick_count
FROM running_windows
