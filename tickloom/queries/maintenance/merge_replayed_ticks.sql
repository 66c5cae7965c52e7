-- uses: accepted_ticks
WITH offered AS (SELECT symbol, price, volume, event_time FROM accepted_ticks),
kept AS (SELECT symbol, price, volume, event_time FROM stock_ticks),
tagged AS (
    SELECT *, 'kept' AS side FROM kept
    UNION ALL SELECT *, 'offered' FROM offered
    UNION ALL SELECT *, 'new' FROM (SELECT * FROM offered EXCEPT SELECT * FROM kept)
)
SELECT symbol, event_time::DATE AS trade_date,
       count(*) FILTER (side = 'kept') AS rows_before, count(*) FILTER (side = 'new') AS inserted,
       count(*) FILTER (side = 'offered') - inserted AS skipped, rows_before + inserted AS rows_after
FROM tagged
GROUP BY symbol, trade_date
