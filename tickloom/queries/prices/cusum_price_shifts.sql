-- uses: minute_returns
WITH RECURSIVE changes AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS place FROM minute_returns
),
steps AS (
    SELECT symbol, 0::BIGINT AS place, window_start, 0::DOUBLE AS up, 0::DOUBLE AS down FROM changes WHERE place = 1
    UNION ALL
    SELECT c.symbol, c.place, c.window_start,
           greatest(0, CASE WHEN greatest(up, down) < 0.03 THEN up ELSE 0 END + log_return - 0.0005),
           greatest(0, CASE WHEN greatest(up, down) < 0.03 THEN down ELSE 0 END - log_return - 0.0005)
    FROM steps s JOIN changes c ON c.symbol = s.symbol AND c.place = s.place + 1
)
SELECT symbol, window_start, row_number() OVER (PARTITION BY symbol ORDER BY place) AS signal_no,
       CASE WHEN up >= 0.03 THEN 'up' ELSE 'down' END AS direction, greatest(up, down) AS strength
FROM steps
WHERE greatest(up, down) >= 0.03
