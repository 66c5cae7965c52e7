WITH scored AS (
    SELECT *, window_end AS event_time,
           abs((max_price::DOUBLE - avg_price::DOUBLE) / avg_price::DOUBLE) AS deviation
    FROM stock_metrics
    WHERE avg_price <> 0 AND abs(max_price - avg_price) - 0.00005 >= 0.03 * (abs(avg_price) + 0.00005)
)
SELECT symbol, event_time, count(*) AS anomalous_revisions, min(id) AS first_metric_id, max(deviation) AS peak_deviation
FROM scored ANTI JOIN stock_anomalies USING (symbol, event_time)
GROUP BY ALL
