WITH replayed AS (
    SELECT symbol, date_trunc('minute', event_time) AS window_start, id,
           count(*) OVER so_far AS place,
           (sum(price) OVER so_far)::DOUBLE / count(*) OVER so_far AS mean,
           (max(price) OVER so_far)::DOUBLE AS peak
    FROM stock_ticks
    WINDOW so_far AS (PARTITION BY symbol, date_trunc('minute', event_time) ORDER BY id)
),
scored AS (
    SELECT *, abs((peak - mean) / nullif(mean, 0)) AS score, coalesce(score >= 0.03::DOUBLE, false) AS fires
    FROM replayed
)
SELECT symbol, window_start, min(id) FILTER (fires) AS trigger_id, min(place) FILTER (fires) AS trigger_no,
       arg_min(score, id) FILTER (fires) AS trigger_deviation, arg_max(fires, id) AS still_anomalous
FROM scored
GROUP BY ALL
HAVING bool_or(fires)
