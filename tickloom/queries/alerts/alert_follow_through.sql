-- uses: price_anomalies
WITH priced AS (SELECT * FROM stock_ticks WHERE price > 0),
last_prices AS (SELECT symbol, event_time, arg_max(price, id) AS price FROM priced GROUP BY ALL),
horizons AS (
    SELECT a.symbol, a.event_time, unnest([1, 5, 30]) AS horizon_minutes, t.price AS base_price
    FROM price_anomalies a ASOF LEFT JOIN last_prices t ON a.symbol = t.symbol AND a.event_time > t.event_time
),
later AS (
    SELECT h.*, arg_max(t.price, (t.event_time, t.id)) AS later_price,
           count(t.id) AS later_ticks, coalesce(sum(t.volume), 0)::BIGINT AS later_volume
    FROM horizons h
    LEFT JOIN priced t ON t.symbol = h.symbol
        AND t.event_time >= h.event_time AND t.event_time < h.event_time + to_minutes(horizon_minutes)
    GROUP BY ALL
)
SELECT symbol, event_time, horizon_minutes, base_price, later_price,
       later_price::DOUBLE / base_price::DOUBLE - 1 AS forward_return, later_ticks, later_volume
FROM later
