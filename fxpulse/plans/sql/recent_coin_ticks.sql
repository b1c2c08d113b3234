-- The 30 newest ETH ticks.
SELECT * FROM tick_rows_enriched WHERE coin = 'ETH' ORDER BY event_time DESC, id DESC LIMIT 30
