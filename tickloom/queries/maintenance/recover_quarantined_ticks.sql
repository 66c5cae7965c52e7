-- uses: validate_ticks
WITH repaired AS (
    SELECT record_offset, verdict, event_time,
           coalesce(symbol, try(decode(record_key))) AS symbol,
           CASE WHEN price IS NOT NULL OR regexp_full_match(message ->> '$.price', '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(try_cast(message ->> '$.price' AS DOUBLE)::VARCHAR AS DECIMAL(12, 4)) END AS price,
           CASE WHEN json_type(message, '$.volume') = 'DOUBLE'
                     OR regexp_full_match(message ->> '$.volume', '-?[0-9]+(\.[0-9]+)?')
                THEN try_cast(trunc(try_cast(message ->> '$.volume' AS DOUBLE)) AS INTEGER) END AS volume
    FROM validate_ticks JOIN decode_ticks USING (record_offset) JOIN wire_messages USING (record_offset)
    WHERE verdict <> 'accepted'
),
judged AS (
    SELECT *,
           CASE WHEN verdict = 'malformed' THEN verdict
                WHEN symbol IS NULL THEN 'bad_symbol'
                WHEN price IS NULL THEN 'bad_price'
                WHEN volume IS NULL THEN 'bad_volume'
                WHEN event_time IS NULL THEN 'bad_time'
                ELSE 'accepted' END AS new_verdict
    FROM repaired
)
SELECT record_offset, verdict, new_verdict, symbol, price, volume, event_time FROM judged WHERE new_verdict = 'accepted'
UNION ALL BY NAME
SELECT record_offset, verdict, new_verdict FROM judged WHERE new_verdict <> 'accepted'
