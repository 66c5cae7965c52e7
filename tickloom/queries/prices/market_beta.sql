-- uses: minute_returns
WITH paired AS (
    SELECT symbol, log_return AS own,
           avg(log_return) OVER (
               PARTITION BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ) AS market
    FROM minute_returns
)
SELECT symbol, count(*) AS common_minutes,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM paired
WHERE market IS NOT NULL
GROUP BY symbol
HAVING count(*) >= 10
