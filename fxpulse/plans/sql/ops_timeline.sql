-- Writes and mean floored ingest lag per minute of write time over 120 minutes.
SELECT date_trunc('minute', processed_at) AS minute,
       avg(greatest((epoch_us(processed_at) - epoch_us(event_time)) / 1000000.0, 0.0)) AS ingest_lag_s,
       count(*) AS writes_per_min
FROM tick_rows_enriched
WHERE processed_at >= TIMESTAMPTZ '2025-12-24 00:00:00+00' - INTERVAL 120 MINUTE
GROUP BY 1
ORDER BY 1
