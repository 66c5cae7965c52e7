-- uses: classify_responses
WITH polls AS (
    SELECT response_id, symbol, fetched_at, status,
           lead(fetched_at) OVER in_time AS next_poll,
           row_number() OVER in_time AS place,
           count(*) FILTER (status = 'ok') OVER in_time AS outage
    FROM candle_responses JOIN classify_responses USING (response_id, symbol)
    WINDOW in_time AS (PARTITION BY symbol ORDER BY fetched_at, response_id)
)
SELECT first(response_id ORDER BY place) AS first_response_id, symbol,
       min(fetched_at) AS started_at,
       first(status ORDER BY place) AS first_status,
       count(*) AS failures,
       count(*) FILTER (status = 'rate_limited') AS rate_limited,
       last(next_poll ORDER BY place) AS recovered_at
FROM polls
WHERE status <> 'ok'
GROUP BY symbol, outage
