-- One row of freshness counters at as_of.
WITH hc AS (
    SELECT
        (SELECT count(*) FILTER (WHERE ingested_at >= TIMESTAMPTZ '2025-12-24 00:00:00+00' - INTERVAL 5 MINUTE) FROM tick_rows) AS raw_rows_5m,
        (SELECT max(ingested_at) FROM tick_rows) AS latest_raw_time,
        (SELECT count(*) FILTER (WHERE processed_at >= TIMESTAMPTZ '2025-12-24 00:00:00+00' - INTERVAL 5 MINUTE) FROM tick_rows_enriched) AS enriched_rows_5m,
        (SELECT max(processed_at) FROM tick_rows_enriched) AS latest_stream_time,
        (SELECT max(rate_date) FROM rate_history) AS latest_batch_date,
        (SELECT count(*) FILTER (WHERE rate_date = DATE '2025-12-24') FROM rate_history) AS batch_rows_today
)
SELECT * FROM hc
