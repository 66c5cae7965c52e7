WITH hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, symbol,
           arg_max(price * 10000, (event_time, id))::DOUBLE / arg_min(price * 10000, (event_time, id))::DOUBLE - 1
               AS price_change,
           sum(volume)::BIGINT AS total_volume
    FROM stock_ticks
    WHERE price > 0
    GROUP BY ALL
),
entries AS (
    SELECT *, 'gainers' AS board, price_change AS merit FROM hours WHERE price_change > 0
    UNION ALL SELECT *, 'losers', -price_change FROM hours WHERE price_change < 0
    UNION ALL SELECT *, 'most_traded', total_volume FROM hours
)
SELECT hour_start, board,
       (row_number() OVER (PARTITION BY hour_start, board ORDER BY merit DESC, symbol))::INTEGER AS row_no,
       symbol, price_change, total_volume
FROM entries
QUALIFY row_no <= 10
