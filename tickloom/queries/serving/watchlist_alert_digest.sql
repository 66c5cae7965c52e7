-- uses: watchlist_entries
SELECT watchlist_id, event_time::DATE AS trade_date,
       count(DISTINCT symbol) AS alerted_symbols,
       count(DISTINCT (symbol, event_time)) AS alerted_windows,
       first(symbol ORDER BY pct_deviation DESC, symbol) AS worst_symbol,
       max(pct_deviation) AS peak_deviation
FROM watchlist_entries JOIN stock_anomalies USING (symbol)
GROUP BY ALL
