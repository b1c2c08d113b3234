-- Every version of each daily rate with the time it held.
WITH loads AS (
    SELECT currency_pair, rate_date, source, transformed_at, TRY_CAST(trim(rate) AS DECIMAL(18,6)) AS rate, TRY_CAST(trim(pct_change) AS DECIMAL(10,4)) AS pct_change
    FROM rate_history
    WHERE currency_pair IS NOT NULL AND rate_date IS NOT NULL AND source IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency_pair, rate_date, source, transformed_at ORDER BY id DESC) = 1
),
starts AS (
    SELECT * FROM loads
    WINDOW w AS (PARTITION BY currency_pair, rate_date, source ORDER BY transformed_at NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR rate IS DISTINCT FROM lag(rate) OVER w OR pct_change IS DISTINCT FROM lag(pct_change) OVER w
)
SELECT currency_pair, rate_date, source, CAST(row_number() OVER w AS INT) AS version, rate, pct_change,
       transformed_at AS valid_from, lead(transformed_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY currency_pair, rate_date, source ORDER BY transformed_at NULLS FIRST)
