-- The 30 newest ticks.
SELECT * FROM tick_rows_enriched ORDER BY event_time DESC, id DESC LIMIT 30
