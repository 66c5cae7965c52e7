WITH held AS (
    SELECT *, event_time::DATE AS trade_date,
           epoch_us(lead(event_time) OVER (PARTITION BY symbol, event_time::DATE ORDER BY event_time, id))
           - epoch_us(event_time) AS weight
    FROM stock_ticks
    WHERE price > 0
),
days AS (
    SELECT symbol, trade_date, arg_min(price, (event_time, id)) AS open_price,
           arg_max(price, (event_time, id)) AS close_price,
           sum(price::DOUBLE * weight) / nullif(sum(weight), 0) AS weighted
    FROM held
    GROUP BY ALL
)
SELECT symbol, trade_date, open_price, close_price, coalesce(weighted, close_price::DOUBLE) AS twap,
       lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close,
       open_price::DOUBLE / previous_close::DOUBLE - 1 AS overnight_gap,
       close_price::DOUBLE / previous_close::DOUBLE - 1 AS daily_return
FROM days
