-- FIFO-buffer trailing mean of every stored raw tick, in id order per coin.
WITH k AS (
    SELECT *, epoch_us(event_time) AS t, CAST(price_usd * 1000000 AS HUGEINT) AS m FROM tick_rows
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY coin ORDER BY id) AS idx FROM k
),
firsts AS (
    SELECT *, min(idx) OVER (PARTITION BY coin ORDER BY t RANGE BETWEEN 60000000 PRECEDING AND UNBOUNDED FOLLOWING) AS first_idx
    FROM numbered
),
fronts AS (
    SELECT *, max(first_idx) OVER (PARTITION BY coin ORDER BY idx ROWS UNBOUNDED PRECEDING) AS j,
           sum(m) OVER (PARTITION BY coin ORDER BY idx ROWS UNBOUNDED PRECEDING) AS cs
    FROM firsts
),
framed AS (
    SELECT a.*, a.cs - (b.cs - b.m) AS s, a.idx - b.idx + 1 AS n
    FROM fronts a JOIN fronts b ON a.coin = b.coin AND b.idx = a.j
),
meaned AS (
    SELECT *, CASE WHEN n >= 2 THEN CAST(((2 * s + n) // (2 * n)) / 1000000 AS DECIMAL(18,6)) END AS vwap_1min, CASE WHEN n >= 2 THEN (2 * s + n) // (2 * n) END AS v FROM framed
)
SELECT id, coin, pair, price_usd, event_time, vwap_1min, CASE WHEN v IS NULL OR v = 0 THEN NULL ELSE TRY_CAST(sign(m - v) * ((2 * abs(m - v) * 1000000 + v) // (2 * v)) / 10000 AS DECIMAL(10,4)) END AS pct_from_vwap
FROM meaned
