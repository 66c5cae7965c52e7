WITH lags AS (
    SELECT *, epoch_us(created_at) - epoch_us(event_time) AS lag_us,
           max(event_time) OVER (PARTITION BY symbol ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS newest
    FROM stock_ticks
),
days AS (
    SELECT symbol, event_time::DATE AS trade_date, count(*) AS tick_count, count(lag_us) AS known,
           list(lag_us ORDER BY lag_us) FILTER (lag_us IS NOT NULL) AS sorted,
           count(*) FILTER (event_time < newest) AS out_of_order
    FROM lags
    GROUP BY ALL
)
SELECT symbol, trade_date, tick_count, tick_count - known AS unknown_lags, sorted[(known + 1) // 2] AS median_lag_us,
       sorted[(99 * known + 99) // 100] AS p99_lag_us, sorted[known] AS max_lag_us, out_of_order
FROM days
