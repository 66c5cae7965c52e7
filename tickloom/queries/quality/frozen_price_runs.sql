SELECT arg_min(id, (event_time, id)) AS first_id, symbol, min(event_time) AS run_start, max(event_time) AS run_end,
       price, count(*) AS tick_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time, id)
              - row_number() OVER (PARTITION BY symbol, price ORDER BY event_time, id) AS run
    FROM stock_ticks
)
GROUP BY symbol, price, run
HAVING count(*) >= 5
