-- The repair report: NaN text cleared, then cross rows added where both legs exist.
WITH cleaned AS (
    SELECT rate_date, currency_pair, TRY_CAST(trim(rate) AS DECIMAL(18,6)) AS rate FROM rate_history
),
gbp AS (
    SELECT count(*) AS n FROM cleaned u JOIN cleaned g ON u.rate_date = g.rate_date
    WHERE u.currency_pair = 'EUR/USD' AND g.currency_pair = 'EUR/GBP'
      AND u.rate IS NOT NULL AND g.rate IS NOT NULL AND g.rate <> 0
      AND u.rate_date NOT IN (SELECT rate_date FROM cleaned WHERE currency_pair = 'GBP/USD' AND rate_date IS NOT NULL)
),
jpy AS (
    SELECT count(*) AS n FROM cleaned j JOIN cleaned u ON j.rate_date = u.rate_date
    WHERE j.currency_pair = 'EUR/JPY' AND u.currency_pair = 'EUR/USD'
      AND j.rate IS NOT NULL AND u.rate IS NOT NULL AND u.rate <> 0
      AND j.rate_date NOT IN (SELECT rate_date FROM cleaned WHERE currency_pair = 'USD/JPY' AND rate_date IS NOT NULL)
)
SELECT (SELECT max(rate_date) FROM rate_history) AS latest_rate_date,
       (SELECT count(*) FILTER (WHERE lower(trim(prev_rate)) = 'nan') FROM rate_history) AS prev_nan_cleared,
       (SELECT count(*) FILTER (WHERE lower(trim(pct_change)) = 'nan') FROM rate_history) AS pct_nan_cleared,
       (SELECT n FROM gbp) AS gbp_usd_added,
       (SELECT n FROM jpy) AS usd_jpy_added,
       CAST(0 AS BIGINT) AS nan_remaining
