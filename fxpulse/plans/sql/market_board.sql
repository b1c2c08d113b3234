-- Live and daily cards in one shape, first six of each.
WITH typed AS (
    SELECT id, currency_pair, base, quote,
           TRY_CAST(trim(rate) AS DECIMAL(18,6)) AS rate,
           TRY_CAST(trim(prev_rate) AS DECIMAL(18,6)) AS prev_rate,
           TRY_CAST(trim(pct_change) AS DECIMAL(10,4)) AS pct_change,
           rate_date, source, ingested_at, transformed_at
    FROM rate_history
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY currency_pair
            ORDER BY rate_date DESC NULLS LAST, transformed_at DESC NULLS LAST, id DESC) AS rn
        FROM typed)
    WHERE rn = 1
),
snap AS (
    SELECT * FROM latest
    UNION ALL
    SELECT NULL, x.currency_pair, x.base, x.quote, x.rate, x.prev_rate, x.pct_change, x.rate_date,
           'derived_frankfurter', x.ingested_at, CAST(NULL AS TIMESTAMP)
    FROM (
        SELECT 'GBP/USD' AS currency_pair, 'GBP' AS base, 'USD' AS quote,
               CASE WHEN d IS NULL OR n IS NULL OR d = 0 THEN NULL ELSE TRY_CAST(sign(n) * sign(d) * ((2 * abs(n) * 1000000 + abs(d)) // (2 * abs(d))) / 1000000 AS DECIMAL(18,6)) END AS rate,
               CASE WHEN pd IS NULL OR pd = 0 THEN NULL ELSE CASE WHEN pd IS NULL OR pn IS NULL OR pd = 0 THEN NULL ELSE TRY_CAST(sign(pn) * sign(pd) * ((2 * abs(pn) * 1000000 + abs(pd)) // (2 * abs(pd))) / 1000000 AS DECIMAL(18,6)) END END AS prev_rate,
               CASE WHEN n IS NULL OR d IS NULL OR d = 0 OR pn IS NULL OR pn = 0 OR pd IS NULL OR pd = 0 THEN NULL ELSE TRY_CAST(sign(n * pd - d * pn) * sign(d * pn) * ((2 * abs(n * pd - d * pn) * 1000000 + abs(d * pn)) // (2 * abs(d * pn))) / 10000 AS DECIMAL(10,4)) END AS pct_change, rate_date, ingested_at
        FROM (SELECT CAST(u.rate * 1000000 AS HUGEINT) AS n, CAST(g.rate * 1000000 AS HUGEINT) AS d,
                     CAST(u.prev_rate * 1000000 AS HUGEINT) AS pn, CAST(g.prev_rate * 1000000 AS HUGEINT) AS pd,
                     u.rate_date, u.ingested_at
              FROM latest u, latest g, latest j
              WHERE u.currency_pair = 'EUR/USD' AND g.currency_pair = 'EUR/GBP' AND j.currency_pair = 'EUR/JPY')
        UNION ALL
        SELECT 'USD/JPY', 'USD', 'JPY', CASE WHEN d IS NULL OR n IS NULL OR d = 0 THEN NULL ELSE TRY_CAST(sign(n) * sign(d) * ((2 * abs(n) * 1000000 + abs(d)) // (2 * abs(d))) / 1000000 AS DECIMAL(18,6)) END,
               CASE WHEN pd IS NULL OR pd = 0 THEN NULL ELSE CASE WHEN pd IS NULL OR pn IS NULL OR pd = 0 THEN NULL ELSE TRY_CAST(sign(pn) * sign(pd) * ((2 * abs(pn) * 1000000 + abs(pd)) // (2 * abs(pd))) / 1000000 AS DECIMAL(18,6)) END END,
               CASE WHEN n IS NULL OR d IS NULL OR d = 0 OR pn IS NULL OR pn = 0 OR pd IS NULL OR pd = 0 THEN NULL ELSE TRY_CAST(sign(n * pd - d * pn) * sign(d * pn) * ((2 * abs(n * pd - d * pn) * 1000000 + abs(d * pn)) // (2 * abs(d * pn))) / 10000 AS DECIMAL(10,4)) END, rate_date, ingested_at
        FROM (SELECT CAST(j.rate * 1000000 AS HUGEINT) AS n, CAST(u.rate * 1000000 AS HUGEINT) AS d,
                     CAST(j.prev_rate * 1000000 AS HUGEINT) AS pn, CAST(u.prev_rate * 1000000 AS HUGEINT) AS pd,
                     u.rate_date, u.ingested_at
              FROM latest u, latest g, latest j
              WHERE u.currency_pair = 'EUR/USD' AND g.currency_pair = 'EUR/GBP' AND j.currency_pair = 'EUR/JPY')
    ) x
    WHERE x.rate IS NOT NULL AND x.currency_pair NOT IN (SELECT currency_pair FROM latest WHERE currency_pair IS NOT NULL)
),
lt AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY coin ORDER BY event_time DESC, id DESC) AS rn
        FROM tick_rows_enriched)
    WHERE rn = 1
    ORDER BY event_time DESC, id DESC
    LIMIT 3
),
top AS (SELECT * FROM snap ORDER BY source NULLS FIRST, currency_pair NULLS FIRST LIMIT 10),
cards AS (
    SELECT 'live' AS board,
           CAST(row_number() OVER (ORDER BY event_time DESC, id DESC) AS INTEGER) AS position,
           pair, price_usd AS price, coalesce(pct_from_vwap, 0) AS change, 'signal' AS change_label
    FROM lt
    UNION ALL
    SELECT 'daily',
           CAST(row_number() OVER (ORDER BY source NULLS FIRST, currency_pair NULLS FIRST) AS INTEGER),
           currency_pair, rate, coalesce(pct_change, 0),
           CASE WHEN pct_change IS NOT NULL THEN '24h' ELSE 'signal' END
    FROM top
)
SELECT board, position, pair, price, CAST(change AS DECIMAL(10,4)) AS change, change_label,
       CASE WHEN change >= 0 THEN 'up' ELSE 'down' END AS direction
FROM cards WHERE position <= 6
