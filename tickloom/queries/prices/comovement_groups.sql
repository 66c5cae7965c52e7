-- uses: pair_correlations
WITH RECURSIVE strong AS (SELECT * FROM pair_correlations WHERE common_minutes >= 20 AND correlation >= 0.6),
edges AS (SELECT symbol_a AS node, symbol_b AS other FROM strong UNION ALL SELECT symbol_b, symbol_a FROM strong),
reached AS (
    SELECT DISTINCT symbol, symbol AS member FROM stock_ticks
    UNION
    SELECT symbol, other FROM reached JOIN edges ON node = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM edges WHERE node = symbol) AS links
FROM reached
GROUP BY symbol
