-- (pair, date, source) keys loaded more than once.
WITH typed AS (
    SELECT id, currency_pair, base, quote,
           TRY_CAST(trim(rate) AS DECIMAL(18,6)) AS rate,
           TRY_CAST(trim(prev_rate) AS DECIMAL(18,6)) AS prev_rate,
           TRY_CAST(trim(pct_change) AS DECIMAL(10,4)) AS pct_change,
           rate_date, source, ingested_at, transformed_at
    FROM rate_history
)
SELECT currency_pair, rate_date, source,
       count(*) AS rows, count(DISTINCT rate) AS distinct_rates,
       min(id) AS first_id, max(id) AS last_id
FROM typed
GROUP BY currency_pair, rate_date, source
HAVING count(*) > 1
