-- What each published record must hold; the spelling of its JSON is free.
-- uses: newest_candle_ticks, watchlist_entries
SELECT response_id, symbol AS record_key, price::DOUBLE AS price, volume,
       strftime(event_time, '%Y-%m-%dT%H:%M:%S+00:00') AS event_time, 'vendor' AS source
FROM newest_candle_ticks
WHERE symbol IN (SELECT symbol FROM watchlist_entries)
