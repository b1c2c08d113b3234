-- Rows on the table-wide latest date, first 10 by source, pair and id.
WITH typed AS (
    SELECT id, currency_pair, base, quote,
           TRY_CAST(trim(rate) AS DECIMAL(18,6)) AS rate,
           TRY_CAST(trim(prev_rate) AS DECIMAL(18,6)) AS prev_rate,
           TRY_CAST(trim(pct_change) AS DECIMAL(10,4)) AS pct_change,
           rate_date, source, ingested_at, transformed_at
    FROM rate_history
)
SELECT * FROM typed
WHERE rate_date = (SELECT max(rate_date) FROM typed)
ORDER BY source NULLS FIRST, currency_pair NULLS FIRST, id NULLS FIRST
LIMIT 10
