WITH surrounded AS (
    SELECT *, median(price::DECIMAL(18, 5)) OVER around AS middle, count(*) OVER around AS neighbours
    FROM stock_ticks
    WHERE price > 0
    WINDOW around AS (
        PARTITION BY symbol, event_time::DATE ORDER BY event_time, id
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT id, symbol, event_time, price, middle::DOUBLE AS local_median, 'outlier' AS reason
FROM surrounded
WHERE neighbours >= 4 AND abs(price - middle) >= 0.03 * middle
UNION ALL
SELECT id, symbol, event_time, price, NULL, 'not_positive' FROM stock_ticks WHERE price <= 0
