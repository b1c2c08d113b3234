-- Newest row per pair, sorted by source and pair.
WITH typed AS (
    SELECT id, currency_pair, base, quote,
           TRY_CAST(trim(rate) AS DECIMAL(18,6)) AS rate,
           TRY_CAST(trim(prev_rate) AS DECIMAL(18,6)) AS prev_rate,
           TRY_CAST(trim(pct_change) AS DECIMAL(10,4)) AS pct_change,
           rate_date, source, ingested_at, transformed_at
    FROM rate_history
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY currency_pair
            ORDER BY rate_date DESC NULLS LAST, transformed_at DESC NULLS LAST, id DESC) AS rn
        FROM typed)
    WHERE rn = 1
)
SELECT * FROM latest ORDER BY source NULLS FIRST, currency_pair NULLS FIRST
