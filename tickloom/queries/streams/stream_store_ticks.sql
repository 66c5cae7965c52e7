-- uses: accepted_ticks
SELECT record_offset, symbol, price, volume, event_time FROM accepted_ticks
