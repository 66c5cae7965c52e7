-- uses: classify_responses, bar_times_in_utc
SELECT response_id, symbol, close_price AS price, volume, bar_time AS event_time,
       utc_time AS converted_time
FROM vendor_bars JOIN classify_responses USING (response_id, symbol) JOIN bar_times_in_utc USING (bar_time)
WHERE status = 'ok' AND is_newest
