-- uses: current_metrics
WITH load AS (
    SELECT symbol, date_trunc('minute', event_time) AS window_start, sum(price) AS price_sum,
           min(price) AS lowest, max(price) AS highest, sum(volume)::BIGINT AS volume, count(*) AS ticks
    FROM stock_ticks
    GROUP BY ALL
)
SELECT symbol, window_start,
       CASE WHEN ticks IS NULL THEN m.avg_price::DOUBLE
            ELSE (coalesce(m.avg_price * m.tick_count, 0) + price_sum)::DOUBLE
                 / nullif(coalesce(m.tick_count, 0) + ticks, 0) END AS avg_price,
       least(m.min_price, lowest) AS min_price, greatest(m.max_price, highest) AS max_price,
       coalesce(m.total_volume, 0) + coalesce(volume, 0) AS total_volume,
       coalesce(m.tick_count, 0) + coalesce(ticks, 0) AS tick_count,
       CASE WHEN ticks IS NULL THEN 'kept' WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM current_metrics m FULL JOIN load USING (symbol, window_start)
