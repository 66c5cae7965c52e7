-- uses: current_metrics
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY window_start))::INTEGER AS row_no,
       window_end AS "time", avg_price::DOUBLE AS avg_price
FROM (SELECT * FROM current_metrics QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) <= 30)
