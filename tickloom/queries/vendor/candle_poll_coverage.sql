-- uses: newest_candle_ticks, upsert_candle_history
WITH published AS (
    SELECT symbol, event_time AS bar_time, count(*) AS sent, sum(volume) - arg_max(volume, response_id) AS repeated
    FROM newest_candle_ticks
    GROUP BY ALL
)
SELECT symbol, bar_time::DATE AS trade_date,
       coalesce(sum(sent), 0)::BIGINT AS published_ticks,
       count(sent) AS published_candles,
       coalesce(sum(repeated), 0)::BIGINT AS repeated_volume,
       count(*) FILTER (sent IS NULL) AS missed_candles,
       coalesce(sum(volume) FILTER (sent IS NULL), 0)::BIGINT AS missed_volume
FROM published FULL JOIN upsert_candle_history USING (symbol, bar_time)
GROUP BY ALL
