-- Expected pairs with no row on each stored rate date.
WITH dates AS (SELECT DISTINCT rate_date FROM rate_history WHERE rate_date IS NOT NULL),
expected AS (
    SELECT unnest(['EUR/USD', 'EUR/GBP', 'EUR/JPY', 'GBP/USD', 'USD/JPY', 'BTC/USD', 'ETH/USD', 'SOL/USD']) AS missing_pair
)
SELECT d.rate_date, e.missing_pair
FROM dates d, expected e
WHERE NOT EXISTS (
    SELECT 1 FROM rate_history r WHERE r.rate_date = d.rate_date AND r.currency_pair = e.missing_pair)
