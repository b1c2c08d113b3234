-- Ticks from successful spot responses whose amount is a finite decimal.
WITH r AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY response_id) AS rn FROM spot_responses)
    WHERE rn = 1 AND status_code = 200
),
a AS (
    SELECT response_id, coin, requested_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'OBJECT'
                 AND json_type(body, '$.data.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                THEN trim(json_extract_string(body, '$.data.amount')) END AS amount
    FROM r
)
SELECT response_id, coin, CAST(amount AS DOUBLE) AS price_usd, coin || '/USD' AS pair,
       requested_at AS event_time, 'coinbase_stream' AS source
FROM a WHERE TRY_CAST(amount AS DECIMAL(38,18)) IS NOT NULL
