-- uses: accepted_ticks
WITH batches AS (
    SELECT delivery, row_number() OVER (ORDER BY delivery) - 1 AS batch_id
    FROM (SELECT DISTINCT date_trunc('hour', received_at) AS delivery FROM tick_records)
)
SELECT record_offset, symbol, price, volume, event_time, batch_id
FROM accepted_ticks JOIN batches USING (delivery)
WHERE batch_id > 0
