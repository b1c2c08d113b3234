-- Cleaned rows of every run date with the stored previous-day rate and change.
WITH latest_docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC, body DESC) AS rn
        FROM landed_documents)
    WHERE rn = 1
),
docs AS (
    SELECT *,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS valid,
           TRY_CAST(regexp_extract(object_key, '(\d{4}-\d{2}-\d{2})\.json$', 1) AS DATE) AS run_date
    FROM latest_docs
),
entries AS (
    SELECT d.object_key, d.run_date, d.body, e.key AS entry_key, e.value AS v, e.type AS t,
           CASE WHEN left(d.object_key, 12) = 'frankfurter/' THEN 'forex' ELSE 'crypto' END AS kind
    FROM docs d, json_each(d.body, '$.rates') e
    WHERE d.valid AND json_type(d.body, '$.rates') = 'OBJECT'
      AND (left(d.object_key, 12) = 'frankfurter/' OR left(d.object_key, 9) = 'coinbase/')
),
amounts AS (
    SELECT *,
           CASE WHEN kind = 'forex' THEN t
                WHEN t = 'OBJECT' THEN json_type(v, '$.amount') END AS atype,
           CASE WHEN kind = 'forex' THEN v ELSE json_extract(v, '$.amount') END AS av
    FROM entries
),
parsed AS (
    SELECT *,
           CASE WHEN atype IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                THEN trim(json_extract_string(av, '$')) END AS txt
    FROM amounts
),
classified AS (
    SELECT *, TRY_CAST(txt AS DECIMAL(18,6)) AS rate,
           CASE WHEN kind = 'forex' AND (atype IS NULL OR atype = 'NULL') THEN 'missing_value'
                WHEN kind = 'crypto' AND (t <> 'OBJECT' OR atype IS NULL OR atype = 'NULL') THEN 'missing_value'
                WHEN TRY_CAST(txt AS DECIMAL(38,18)) IS NULL THEN 'not_numeric'
                WHEN TRY_CAST(txt AS DECIMAL(38,18)) <= 0 THEN 'not_positive'
                WHEN TRY_CAST(txt AS DECIMAL(18,6)) IS NULL THEN 'not_numeric'
           END AS reason
    FROM parsed
),
forex AS (
    SELECT run_date, 'EUR/' || entry_key AS currency_pair, 'EUR' AS base, entry_key AS quote, rate,
           coalesce(CASE WHEN regexp_full_match(json_extract_string(body, '$.date'), '\d{4}-\d{2}-\d{2}')
                         THEN TRY_CAST(json_extract_string(body, '$.date') AS DATE) END, run_date) AS rate_date,
           'frankfurter' AS source,
           TRY_CAST(json_extract_string(body, '$._ingested_at') AS TIMESTAMP) AS ingested_at
    FROM classified WHERE kind = 'forex' AND reason IS NULL
),
crypto AS (
    SELECT run_date, entry_key || '/USD' AS currency_pair, entry_key AS base, 'USD' AS quote, rate,
           run_date AS rate_date, 'coinbase' AS source,
           TRY_CAST(json_extract_string(body, '$._ingested_at') AS TIMESTAMP) AS ingested_at
    FROM classified WHERE kind = 'crypto' AND reason IS NULL
),
legs AS (
    SELECT run_date,
           max(CASE WHEN currency_pair = 'EUR/USD' THEN CAST(rate * 1000000 AS HUGEINT) END) AS usd,
           max(CASE WHEN currency_pair = 'EUR/GBP' THEN CAST(rate * 1000000 AS HUGEINT) END) AS gbp,
           max(CASE WHEN currency_pair = 'EUR/JPY' THEN CAST(rate * 1000000 AS HUGEINT) END) AS jpy,
           max(CASE WHEN currency_pair = 'EUR/USD' THEN rate_date END) AS rate_date,
           max(CASE WHEN currency_pair = 'EUR/USD' THEN ingested_at END) AS ingested_at
    FROM forex GROUP BY run_date
),
crosses AS (
    SELECT run_date, 'GBP/USD' AS currency_pair, 'GBP' AS base, 'USD' AS quote, CASE WHEN gbp IS NULL OR usd IS NULL OR gbp = 0 THEN NULL ELSE TRY_CAST(sign(usd) * sign(gbp) * ((2 * abs(usd) * 1000000 + abs(gbp)) // (2 * abs(gbp))) / 1000000 AS DECIMAL(18,6)) END AS rate,
           rate_date, 'frankfurter_derived' AS source, ingested_at
    FROM legs WHERE usd IS NOT NULL AND gbp IS NOT NULL AND jpy IS NOT NULL
    UNION ALL
    SELECT run_date, 'USD/JPY', 'USD', 'JPY', CASE WHEN usd IS NULL OR jpy IS NULL OR usd = 0 THEN NULL ELSE TRY_CAST(sign(jpy) * sign(usd) * ((2 * abs(jpy) * 1000000 + abs(usd)) // (2 * abs(usd))) / 1000000 AS DECIMAL(18,6)) END, rate_date, 'frankfurter_derived', ingested_at
    FROM legs WHERE usd IS NOT NULL AND gbp IS NOT NULL AND jpy IS NOT NULL
),
typed AS (
    SELECT id, currency_pair, TRY_CAST(trim(rate) AS DECIMAL(18,6)) AS rate, rate_date, transformed_at
    FROM rate_history
),
hist AS (
    SELECT currency_pair, rate_date, rate FROM (
        SELECT *, row_number() OVER (PARTITION BY currency_pair, rate_date
                                     ORDER BY transformed_at DESC NULLS LAST, id DESC) AS rn
        FROM typed)
    WHERE rn = 1
),
rows_ AS (
    SELECT run_date, currency_pair, source, rate_date, rate FROM forex
    UNION ALL SELECT run_date, currency_pair, source, rate_date, rate FROM crosses
    UNION ALL SELECT run_date, currency_pair, source, rate_date, rate FROM crypto
),
joined AS (
    SELECT r.*, CASE WHEN h.rate > 0 THEN h.rate END AS prev_rate
    FROM rows_ r LEFT JOIN hist h
      ON h.currency_pair = r.currency_pair AND h.rate_date = r.rate_date - INTERVAL 1 DAY
)
SELECT run_date, currency_pair, source, rate_date, rate, prev_rate,
       CASE WHEN CAST(prev_rate * 1000000 AS HUGEINT) IS NULL OR CAST(rate * 1000000 AS HUGEINT) IS NULL OR CAST(prev_rate * 1000000 AS HUGEINT) = 0 THEN NULL ELSE TRY_CAST(sign(CAST(rate * 1000000 AS HUGEINT) - CAST(prev_rate * 1000000 AS HUGEINT)) * sign(CAST(prev_rate * 1000000 AS HUGEINT)) * ((2 * abs(CAST(rate * 1000000 AS HUGEINT) - CAST(prev_rate * 1000000 AS HUGEINT)) * 1000000 + abs(CAST(prev_rate * 1000000 AS HUGEINT))) // (2 * abs(CAST(prev_rate * 1000000 AS HUGEINT)))) / 10000 AS DECIMAL(10,4)) END AS pct_change
FROM joined
