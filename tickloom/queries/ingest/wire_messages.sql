-- Each record with its value as JSON, if that is one complete object.
WITH texts AS (SELECT *, try(decode(record_value)) AS text FROM tick_records),
documents AS (SELECT *, try_cast(text AS JSON) AS document FROM texts)
SELECT record_offset, record_key, received_at,
       CASE WHEN json_type(document) = 'OBJECT' THEN document END AS message
FROM documents
