-- Coin rates that raw responses hold for days without a stored rate.
WITH amounts AS (
    SELECT response_id, coin, requested_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(trim(json_extract_string(body, '$.data.amount')) AS DECIMAL(18,6)) END AS rate
    FROM (SELECT DISTINCT * FROM spot_responses) WHERE status_code = 200
),
daily AS (
    SELECT coin || '/USD' AS currency_pair, coin AS base, 'USD' AS quote, rate, CAST(requested_at AS DATE) AS rate_date,
           'coinbase' AS source, CAST(requested_at AS TIMESTAMP) AS ingested_at
    FROM amounts WHERE rate > 0
    QUALIFY row_number() OVER (PARTITION BY coin, CAST(requested_at AS DATE) ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT * FROM daily d
WHERE NOT EXISTS (
    SELECT 1 FROM rate_history h
    WHERE h.currency_pair = d.currency_pair AND h.rate_date = d.rate_date AND TRY_CAST(trim(h.rate) AS DECIMAL(18,6)) > 0)
