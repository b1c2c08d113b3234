-- Staleness checks in order, each only after the earlier ones passed.
WITH c AS (
    SELECT (SELECT count(*) FILTER (WHERE ingested_at > TIMESTAMPTZ '2025-12-24 00:00:00+00' - INTERVAL 2 MINUTE) FROM tick_rows) AS recent,
           (SELECT count(DISTINCT coin) FROM tick_rows_enriched WHERE processed_at > TIMESTAMPTZ '2025-12-24 00:00:00+00' - INTERVAL 5 MINUTE) AS coins
)
SELECT 'raw_table_exists' AS check_name, CAST(1 AS BIGINT) AS observed, true AS passed
UNION ALL SELECT 'raw_recent_ticks', recent, recent > 0 FROM c
UNION ALL SELECT 'enriched_recent_coins', coins, coins > 0 FROM c WHERE recent > 0
