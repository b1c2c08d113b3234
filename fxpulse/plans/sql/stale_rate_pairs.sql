-- Pairs whose newest rate is older than the table's latest date.
WITH m AS (SELECT max(rate_date) AS d FROM rate_history)
SELECT currency_pair, max(rate_date) AS last_rate_date,
       CAST((SELECT d FROM m) - max(rate_date) AS INTEGER) AS days_stale
FROM rate_history
WHERE currency_pair IS NOT NULL AND rate_date IS NOT NULL
GROUP BY currency_pair
HAVING max(rate_date) < (SELECT d FROM m)
