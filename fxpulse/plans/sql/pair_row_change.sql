-- Change of every pair against its previous stored row (one row per pair and date).
WITH typed AS (
    SELECT id, currency_pair, base, quote,
           TRY_CAST(trim(rate) AS DECIMAL(18,6)) AS rate,
           TRY_CAST(trim(prev_rate) AS DECIMAL(18,6)) AS prev_rate,
           TRY_CAST(trim(pct_change) AS DECIMAL(10,4)) AS pct_change,
           rate_date, source, ingested_at, transformed_at
    FROM rate_history
),
daily AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY currency_pair, rate_date
            ORDER BY transformed_at DESC NULLS LAST, id DESC) AS rn
        FROM typed WHERE currency_pair IS NOT NULL AND rate_date IS NOT NULL)
    WHERE rn = 1
),
lagged AS (
    SELECT currency_pair, rate_date, rate,
           lag(rate) OVER (PARTITION BY currency_pair ORDER BY rate_date) AS prev_rate
    FROM daily
),
micros AS (
    SELECT *, CAST(rate * 1000000 AS HUGEINT) AS a, CAST(prev_rate * 1000000 AS HUGEINT) AS b FROM lagged
)
SELECT currency_pair, rate_date, rate, prev_rate, CASE WHEN b IS NULL OR a IS NULL OR b = 0 THEN NULL ELSE TRY_CAST(sign(a - b) * sign(b) * ((2 * abs(a - b) * 1000000 + abs(b)) // (2 * abs(b))) / 10000 AS DECIMAL(10,4)) END AS pct_change
FROM micros
