-- uses: minute_closes
SELECT symbol, window_start, close_price, avg(close_price) OVER band AS band_mean,
       stddev_samp(close_price) OVER band AS band_sd, (close_price - band_mean) / band_sd AS z_score
FROM minute_closes
WINDOW band AS (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER band = 20 AND min(close_price) OVER band < max(close_price) OVER band AND abs(z_score) >= 3
