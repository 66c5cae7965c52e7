-- uses: validate_ticks
SELECT date_trunc('hour', received_at) AS hour_start,
       CASE WHEN json_type(message, '$.source') = 'VARCHAR' THEN message ->> '$.source' ELSE 'unknown' END AS source,
       count(*) AS records,
       count(*) FILTER (verdict <> 'accepted') AS rejected,
       count(*) FILTER (verdict = 'accepted' AND record_key IS DISTINCT FROM encode(symbol)) AS key_mismatches,
       count(*) FILTER (
           verdict = 'accepted'
           AND NOT list_has_all(['symbol', 'price', 'volume', 'event_time', 'source'], json_keys(message))
       ) AS extra_field_records
FROM wire_messages JOIN validate_ticks USING (record_offset) JOIN decode_ticks USING (record_offset)
GROUP BY ALL
