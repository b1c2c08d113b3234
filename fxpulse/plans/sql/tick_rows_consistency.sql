-- Coins and minutes where raw and enriched tick counts differ.
WITH r AS (SELECT coin, date_trunc('minute', event_time) AS minute, count(*) AS n FROM tick_rows GROUP BY 1, 2),
e AS (SELECT coin, date_trunc('minute', event_time) AS minute, count(*) AS n FROM tick_rows_enriched GROUP BY 1, 2)
SELECT coalesce(r.coin, e.coin) AS coin, coalesce(r.minute, e.minute) AS minute,
       coalesce(r.n, 0) AS raw_rows, coalesce(e.n, 0) AS enriched_rows,
       coalesce(r.n, 0) - coalesce(e.n, 0) AS difference
FROM r FULL OUTER JOIN e ON r.coin = e.coin AND r.minute = e.minute
WHERE coalesce(r.n, 0) <> coalesce(e.n, 0)
