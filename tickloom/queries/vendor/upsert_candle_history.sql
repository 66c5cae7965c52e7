-- uses: classify_responses
SELECT symbol, bar_time, open_price, high_price, low_price, close_price, volume, response_id,
       count(*) OVER bar AS sightings,
       count(DISTINCT (open_price, high_price, low_price, close_price, volume)) OVER bar > 1 AS revised
FROM vendor_bars JOIN classify_responses USING (response_id, symbol)
WHERE status = 'ok' AND bar_time IS NOT NULL
  AND open_price + high_price + low_price + close_price + volume IS NOT NULL
WINDOW bar AS (PARTITION BY symbol, bar_time)
QUALIFY response_id = max(response_id) OVER bar
