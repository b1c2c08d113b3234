-- Availability, on-time writes and failed writes of every coin and day, minute by minute.
WITH writes AS (SELECT * FROM tick_rows WHERE ingested_at IS NOT NULL),
span AS (SELECT min(ingested_at) AS first, max(ingested_at) AS last FROM writes),
days AS (SELECT CAST(unnest(generate_series(date_trunc('day', first), last, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
minutes AS (SELECT unnest(generate_series(date_trunc('minute', first), last, INTERVAL 1 MINUTE)) AS m FROM span),
coins AS (SELECT DISTINCT coin FROM writes),
fresh AS (
    SELECT c.coin, CAST(m AS DATE) AS date,
           100.0 * count(*) FILTER (EXISTS (SELECT 1 FROM writes w WHERE w.coin = c.coin AND w.ingested_at > m - INTERVAL 2 MINUTE AND w.ingested_at <= m))
           / count(*) AS uptime_pct
    FROM coins c, minutes, span WHERE m >= first GROUP BY ALL
),
daily AS (
    SELECT coin, CAST(ingested_at AS DATE) AS date, count(*) AS writes,
           100.0 * count(*) FILTER (ingested_at <= event_time + INTERVAL 10 SECOND) / count(*) AS on_time_pct,
           count(*) FILTER ((coin, event_time, price_usd) NOT IN (SELECT (coin, event_time, price_usd) FROM tick_rows_enriched)) AS failed_writes
    FROM writes GROUP BY ALL
)
SELECT coin, date, coalesce(writes, 0) AS writes, uptime_pct, on_time_pct, coalesce(failed_writes, 0) AS failed_writes
FROM coins CROSS JOIN days LEFT JOIN daily USING (coin, date) LEFT JOIN fresh USING (coin, date)
