-- Each bar time read as New York time. Of the two readings of a doubled time, the earlier one counts.
-- uses: vendor_bars
SELECT DISTINCT bar_time, least(
    timezone('UTC', timezone('America/New_York', bar_time)),
    timezone('UTC', timezone('America/New_York', bar_time - INTERVAL 1 HOUR)) + INTERVAL 1 HOUR
) AS utc_time
FROM vendor_bars
