-- uses: wire_messages
SELECT record_offset,
       message ->> '$.symbol' AS symbol,
       CASE WHEN json_type(message, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(message ->> '$.price' AS DOUBLE) END AS price,
       CASE WHEN json_type(message, '$.volume') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(message ->> '$.volume' AS INTEGER) END AS volume,
       try_cast(parts.clock AS TIMESTAMP) - to_minutes(
           CASE parts.sign WHEN '-' THEN -1 ELSE 1 END
           * coalesce(try_cast(parts.hours AS INTEGER) * 60 + try_cast(parts.minutes AS INTEGER), 0)
       ) AS event_time
FROM (
    SELECT *, regexp_extract(
        message ->> '$.event_time',
        '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?$',
        ['clock', 'sign', 'hours', 'minutes']
    ) AS parts
    FROM wire_messages
)
