-- NaN text counts over the whole table and over its latest date.
WITH flags AS (
    SELECT rate_date,
           coalesce(lower(trim(prev_rate)) = 'nan', false) AS p,
           coalesce(lower(trim(pct_change)) = 'nan', false) AS c,
           coalesce(rate_date = (SELECT max(rate_date) FROM rate_history), false) AS latest
    FROM rate_history
)
SELECT 'all' AS scope,
       count(*) FILTER (WHERE p) AS prev_nan,
       count(*) FILTER (WHERE c) AS pct_nan,
       count(*) FILTER (WHERE p AND c) AS both_nan
FROM flags
UNION ALL
SELECT 'latest_date',
       count(*) FILTER (WHERE p AND latest),
       count(*) FILTER (WHERE c AND latest),
       count(*) FILTER (WHERE p AND c AND latest)
FROM flags
