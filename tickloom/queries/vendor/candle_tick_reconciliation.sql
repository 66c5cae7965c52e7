-- uses: upsert_candle_history, bar_times_in_utc
WITH bars AS (
    SELECT symbol, date_trunc('minute', utc_time) AS minute_start,
           arg_max(low_price, bar_time) AS low, arg_max(high_price, bar_time) AS high
    FROM upsert_candle_history JOIN bar_times_in_utc USING (bar_time)
    GROUP BY ALL
),
ticks AS (SELECT symbol, date_trunc('minute', event_time) AS minute_start, price FROM stock_ticks)
SELECT symbol, minute_start::DATE AS trade_date,
       count(DISTINCT minute_start) FILTER (low IS NOT NULL AND price IS NOT NULL) AS matched_minutes,
       count(DISTINCT minute_start) FILTER (price IS NULL) AS candle_only_minutes,
       count(DISTINCT minute_start) FILTER (low IS NULL) AS tick_only_minutes,
       count(price) FILTER (low IS NOT NULL) AS ticks_checked,
       count(*) FILTER (price < low OR price > high) AS ticks_outside
FROM bars FULL JOIN ticks USING (symbol, minute_start)
GROUP BY ALL
