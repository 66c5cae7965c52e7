-- uses: accepted_ticks
SELECT symbol, record_offset, price, volume, event_time, count(*) OVER (PARTITION BY symbol) AS ticks_seen
FROM accepted_ticks
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, record_offset DESC) = 1
