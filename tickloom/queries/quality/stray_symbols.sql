WITH spellings AS (
    SELECT symbol, upper(regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS clean_symbol,
           count(*) AS tick_count, min(event_time) AS first_time, max(event_time) AS last_time
    FROM stock_ticks
    GROUP BY ALL
)
SELECT stray.*, coalesce(clean.tick_count, 0) AS clean_ticks
FROM spellings stray LEFT JOIN spellings clean ON clean.symbol = stray.clean_symbol AND clean.symbol <> ''
WHERE stray.symbol <> stray.clean_symbol OR stray.symbol = ''
