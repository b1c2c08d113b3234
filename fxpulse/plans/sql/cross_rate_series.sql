-- Cross series from stored legs over a 30-day lookback from 2025-06-30.
WITH typed AS (
    SELECT id, currency_pair, base, quote,
           TRY_CAST(trim(rate) AS DECIMAL(18,6)) AS rate,
           TRY_CAST(trim(prev_rate) AS DECIMAL(18,6)) AS prev_rate,
           TRY_CAST(trim(pct_change) AS DECIMAL(10,4)) AS pct_change,
           rate_date, source, ingested_at, transformed_at
    FROM rate_history
),
legs AS (
    SELECT * FROM typed WHERE rate_date >= DATE '2025-06-30' - INTERVAL 30 DAY
),
joined AS (
    SELECT 'GBP/USD' AS currency_pair, 'GBP' AS base, 'USD' AS quote, n.id AS num_id, d.id AS den_id,
           n.rate AS nr, d.rate AS dr, n.rate_date
    FROM legs n JOIN legs d ON n.rate_date = d.rate_date
    WHERE n.currency_pair = 'EUR/USD' AND d.currency_pair = 'EUR/GBP'
    UNION ALL
    SELECT 'USD/JPY', 'USD', 'JPY', n.id, d.id, n.rate, d.rate, n.rate_date
    FROM legs n JOIN legs d ON n.rate_date = d.rate_date
    WHERE n.currency_pair = 'EUR/JPY' AND d.currency_pair = 'EUR/USD'
),
rated AS (
    SELECT *, CASE WHEN CAST(dr * 1000000 AS HUGEINT) IS NULL OR CAST(nr * 1000000 AS HUGEINT) IS NULL OR CAST(dr * 1000000 AS HUGEINT) = 0 THEN NULL ELSE TRY_CAST(sign(CAST(nr * 1000000 AS HUGEINT)) * sign(CAST(dr * 1000000 AS HUGEINT)) * ((2 * abs(CAST(nr * 1000000 AS HUGEINT)) * 1000000 + abs(CAST(dr * 1000000 AS HUGEINT))) // (2 * abs(CAST(dr * 1000000 AS HUGEINT)))) / 1000000 AS DECIMAL(18,6)) END AS rate
    FROM joined WHERE nr IS NOT NULL AND dr IS NOT NULL AND dr <> 0
),
series AS (
    SELECT *, lag(rate) OVER (PARTITION BY currency_pair ORDER BY rate_date, num_id, den_id) AS prev_rate
    FROM rated
),
cross_series AS (
    SELECT currency_pair, base, quote, num_id, den_id, rate, prev_rate,
           CASE WHEN CAST(prev_rate * 1000000 AS HUGEINT) IS NULL OR CAST(rate * 1000000 AS HUGEINT) IS NULL OR CAST(prev_rate * 1000000 AS HUGEINT) = 0 THEN NULL ELSE TRY_CAST(sign(CAST(rate * 1000000 AS HUGEINT) - CAST(prev_rate * 1000000 AS HUGEINT)) * sign(CAST(prev_rate * 1000000 AS HUGEINT)) * ((2 * abs(CAST(rate * 1000000 AS HUGEINT) - CAST(prev_rate * 1000000 AS HUGEINT)) * 1000000 + abs(CAST(prev_rate * 1000000 AS HUGEINT))) // (2 * abs(CAST(prev_rate * 1000000 AS HUGEINT)))) / 10000 AS DECIMAL(10,4)) END AS pct_change,
           rate_date, 'derived_frankfurter' AS source,
           CAST(NULL AS TIMESTAMP) AS ingested_at, CAST(NULL AS TIMESTAMP) AS transformed_at
    FROM series
)
SELECT * FROM cross_series
