-- Every bar of every reply, with null for what cannot be read.
-- uses: vendor_replies
WITH series AS (
    SELECT response_id, symbol, json_transform(reply -> '$."Time Series (1min)"', '"MAP(VARCHAR, JSON)"') AS bars
    FROM vendor_replies
),
entries AS (SELECT response_id, symbol, unnest(map_keys(bars)) AS label, unnest(map_values(bars)) AS bar FROM series)
SELECT response_id, symbol,
       label = max(label) OVER (PARTITION BY response_id) AS is_newest,
       CASE WHEN regexp_full_match(label, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(label, '%Y-%m-%d %H:%M:%S') END AS bar_time,
       try_cast(bar ->> '$."1. open"' AS DECIMAL(12, 4)) AS open_price,
       try_cast(bar ->> '$."2. high"' AS DECIMAL(12, 4)) AS high_price,
       try_cast(bar ->> '$."3. low"' AS DECIMAL(12, 4)) AS low_price,
       try_cast(bar ->> '$."4. close"' AS DECIMAL(12, 4)) AS close_price,
       try_cast(trunc(try_cast(bar ->> '$."5. volume"' AS DOUBLE)) AS INTEGER) AS volume
FROM entries
