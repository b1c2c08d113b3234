-- Valid forex snapshots whose payload date is absent, invalid or not the run date.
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
p AS (
    SELECT object_key, run_date,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.date'), '\d{4}-\d{2}-\d{2}')
                THEN TRY_CAST(json_extract_string(body, '$.date') AS DATE) END AS payload_date
    FROM docs WHERE valid AND left(object_key, 12) = 'frankfurter/'
)
SELECT object_key, run_date, payload_date, CAST(run_date - payload_date AS INTEGER) AS days_behind
FROM p WHERE payload_date IS NULL OR payload_date <> run_date
