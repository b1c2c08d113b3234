-- Per coin: ticks written strictly after as_of - 5 minutes, mean price half up to cents.
SELECT coin, count(*) AS ticks,
       CAST(((2 * sum(CAST(price_usd * 1000000 AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000)) / 100 AS DECIMAL(20,2)) AS avg_price
FROM tick_rows_enriched
WHERE processed_at > TIMESTAMPTZ '2025-12-24 00:00:00+00' - INTERVAL 5 MINUTE
GROUP BY coin
