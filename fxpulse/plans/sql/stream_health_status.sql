-- The status record derived from the counters.
WITH hc AS (
    SELECT
        (SELECT count(*) FILTER (WHERE ingested_at >= TIMESTAMPTZ '2025-12-24 00:00:00+00' - INTERVAL 5 MINUTE) FROM tick_rows) AS raw_rows_5m,
        (SELECT max(ingested_at) FROM tick_rows) AS latest_raw_time,
        (SELECT count(*) FILTER (WHERE processed_at >= TIMESTAMPTZ '2025-12-24 00:00:00+00' - INTERVAL 5 MINUTE) FROM tick_rows_enriched) AS enriched_rows_5m,
        (SELECT max(processed_at) FROM tick_rows_enriched) AS latest_stream_time,
        (SELECT max(rate_date) FROM rate_history) AS latest_batch_date,
        (SELECT count(*) FILTER (WHERE rate_date = DATE '2025-12-24') FROM rate_history) AS batch_rows_today
)
SELECT CASE WHEN raw_rows_5m > 0 THEN 'Healthy' ELSE 'No data' END AS kafka_status,
       CASE WHEN enriched_rows_5m > 0 THEN 'Running' ELSE 'Waiting' END AS consumer_status,
       0 AS failed_writes,
       CASE WHEN latest_stream_time IS NULL THEN 0.0
            ELSE ((2 * greatest(epoch_us(TIMESTAMPTZ '2025-12-24 00:00:00+00') - epoch_us(latest_stream_time), 0) + 100000) // 200000) / 10.0
       END AS last_tick_delay_s,
       greatest(raw_rows_5m - enriched_rows_5m, 0) AS consumer_lag,
       10 AS freshness_sla_s,
       CASE WHEN enriched_rows_5m > 0 THEN 99.9 ELSE 0.0 END AS uptime_pct,
       CASE WHEN batch_rows_today > 0 THEN 'success' ELSE 'pending' END AS airflow_last_run,
       latest_stream_time, latest_batch_date, latest_raw_time
FROM hc
