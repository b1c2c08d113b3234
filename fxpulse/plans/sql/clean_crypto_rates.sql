-- One USD row per coin with a usable amount, dated the run date.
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
crypto AS (
    SELECT run_date, entry_key || '/USD' AS currency_pair, entry_key AS base, 'USD' AS quote, rate,
           run_date AS rate_date, 'coinbase' AS source,
           TRY_CAST(json_extract_string(body, '$._ingested_at') AS TIMESTAMP) AS ingested_at
    FROM classified WHERE kind = 'crypto' AND reason IS NULL
)
SELECT * FROM crypto
