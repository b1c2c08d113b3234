-- Raw ticks written strictly after as_of - 2 minutes.
SELECT count(*) FILTER (WHERE ingested_at > TIMESTAMPTZ '2025-12-24 00:00:00+00' - INTERVAL 2 MINUTE) AS recent_ticks FROM tick_rows
