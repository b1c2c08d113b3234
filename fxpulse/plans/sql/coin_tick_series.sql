-- BTC ticks with event_time at or after as_of - 180 minutes, oldest first.
SELECT * FROM tick_rows_enriched
WHERE coin = 'BTC' AND event_time >= TIMESTAMPTZ '2025-12-24 00:00:00+00' - INTERVAL 180 MINUTE
ORDER BY event_time, id
