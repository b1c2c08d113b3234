-- Watched pairs on the latest stored date.
WITH typed AS (
    SELECT id, currency_pair, base, quote,
           TRY_CAST(trim(rate) AS DECIMAL(18,6)) AS rate,
           TRY_CAST(trim(prev_rate) AS DECIMAL(18,6)) AS prev_rate,
           TRY_CAST(trim(pct_change) AS DECIMAL(10,4)) AS pct_change,
           rate_date, source, ingested_at, transformed_at
    FROM rate_history
)
SELECT id, currency_pair, prev_rate, pct_change, source FROM typed
WHERE rate_date = (SELECT max(rate_date) FROM typed)
  AND currency_pair IN ('BTC/USD', 'ETH/USD', 'SOL/USD', 'GBP/USD', 'USD/JPY')
ORDER BY currency_pair, id
