-- uses: pair_correlations, watchlist_entries
SELECT symbol_a, symbol_b, count(*) AS shared_lists, common_minutes, correlation
FROM pair_correlations
JOIN watchlist_entries a ON a.symbol = symbol_a
JOIN watchlist_entries b ON b.symbol = symbol_b AND b.watchlist_id = a.watchlist_id
WHERE common_minutes >= 10
GROUP BY ALL
