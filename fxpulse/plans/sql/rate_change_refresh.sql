-- Stored rows whose previous rate or change doesn't match the rate of the day before.
WITH typed AS (
    SELECT id, currency_pair, rate_date, transformed_at, TRY_CAST(trim(rate) AS DECIMAL(18,6)) AS rate,
           TRY_CAST(trim(prev_rate) AS DECIMAL(18,6)) AS old_prev_rate, TRY_CAST(trim(pct_change) AS DECIMAL(10,4)) AS old_pct_change
    FROM rate_history
),
before AS (
    SELECT currency_pair, rate_date, rate AS prev FROM typed
    QUALIFY row_number() OVER (PARTITION BY currency_pair, rate_date ORDER BY transformed_at DESC NULLS LAST, id DESC) = 1
),
-- In millionths, so that the change is rounded once and exactly.
both_days AS (
    SELECT t.*, b.prev AS new_prev_rate, CAST(t.rate * 1000000 AS HUGEINT) - CAST(b.prev * 1000000 AS HUGEINT) AS moved, CAST(b.prev * 1000000 AS HUGEINT) AS base
    FROM typed t JOIN before b ON b.currency_pair = t.currency_pair AND b.rate_date = t.rate_date - INTERVAL 1 DAY
    WHERE b.prev > 0 AND t.rate IS NOT NULL
)
SELECT id, currency_pair, rate_date, old_prev_rate, new_prev_rate, old_pct_change, new_pct_change
FROM (SELECT *, TRY_CAST(sign(moved) * ((2 * abs(moved) * 1000000 + base) // (2 * base)) / 10000 AS DECIMAL(10,4)) AS new_pct_change FROM both_days)
WHERE old_prev_rate IS DISTINCT FROM new_prev_rate OR old_pct_change IS DISTINCT FROM new_pct_change
