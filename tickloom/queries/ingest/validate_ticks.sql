-- uses: decode_ticks
SELECT record_offset,
       CASE WHEN message IS NULL THEN 'malformed'
            WHEN symbol IS NULL THEN 'bad_symbol'
            WHEN try_cast(price::VARCHAR AS DECIMAL(12, 4)) IS NULL THEN 'bad_price'
            WHEN volume IS NULL THEN 'bad_volume'
            WHEN event_time IS NULL THEN 'bad_time'
            ELSE 'accepted' END AS verdict
FROM decode_ticks JOIN wire_messages USING (record_offset)
