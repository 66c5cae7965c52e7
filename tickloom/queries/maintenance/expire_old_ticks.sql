SELECT symbol, event_time::DATE AS trade_date,
       count(*) FILTER (NOT is_expired) AS kept_ticks,
       coalesce(sum(volume) FILTER (NOT is_expired), 0)::BIGINT AS kept_volume,
       count(DISTINCT date_trunc('minute', event_time)) FILTER (is_expired) AS saved_windows,
       count(*) FILTER (is_expired) AS expired_ticks,
       coalesce(sum(volume) FILTER (is_expired), 0)::BIGINT AS expired_volume
FROM (SELECT *, event_time < TIMESTAMP '2025-03-07 18:00:00' AS is_expired FROM stock_ticks)
GROUP BY 1, 2
