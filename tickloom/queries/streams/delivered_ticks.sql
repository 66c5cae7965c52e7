-- The accepted ticks, each with the lateness rule's verdict on it.
-- uses: accepted_ticks
WITH marks AS (
    SELECT delivery,
           max(max(event_time)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM accepted_ticks
    GROUP BY delivery
)
SELECT *, coalesce(window_end <= newest_seen - INTERVAL 2 MINUTE, false) AS is_late
FROM accepted_ticks JOIN marks USING (delivery)
