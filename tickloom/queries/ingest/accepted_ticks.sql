-- The accepted ticks in storage types, with their delivery and window.
-- uses: validate_ticks
SELECT record_offset, symbol, try_cast(price::VARCHAR AS DECIMAL(12, 4)) AS price, volume, event_time,
       date_trunc('hour', received_at) AS delivery,
       date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end
FROM decode_ticks JOIN validate_ticks USING (record_offset) JOIN wire_messages USING (record_offset)
WHERE verdict = 'accepted'
