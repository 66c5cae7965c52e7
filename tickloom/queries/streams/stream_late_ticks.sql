-- uses: delivered_ticks
SELECT record_offset, symbol, price, volume, event_time, delivery, newest_seen FROM delivered_ticks WHERE is_late
