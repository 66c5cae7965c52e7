-- uses: minute_closes
WITH RECURSIVE closes AS (
    SELECT *, close_price::DOUBLE AS price, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS place
    FROM minute_closes
),
steps AS (
    SELECT symbol, place, window_start, close_price, price AS fast_average, price AS slow_average
    FROM closes WHERE place = 1
    UNION ALL
    SELECT c.symbol, c.place, c.window_start, c.close_price,
           2 / 13 * price + 11 / 13 * fast_average, 2 / 27 * price + 25 / 27 * slow_average
    FROM steps s JOIN closes c ON c.symbol = s.symbol AND c.place = s.place + 1
)
SELECT * EXCLUDE (place) FROM steps
