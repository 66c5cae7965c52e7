-- Keeping only the newest rows must not change what the dashboard shows.
-- uses: dashboard_refresh
SELECT * FROM dashboard_refresh
