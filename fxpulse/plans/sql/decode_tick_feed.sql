-- Every topic message decoded into typed tick fields with a malformed flag.
WITH msgs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset) AS rn FROM tick_feed)
    WHERE rn = 1
),
obj AS (
    SELECT *, CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END AS is_obj
    FROM msgs
),
typed_fields AS (
    SELECT *,
           CASE WHEN is_obj THEN json_type(msg_value, '$.price_usd') END AS t_price,
           CASE WHEN is_obj THEN json_type(msg_value, '$.coin') END AS t_coin,
           CASE WHEN is_obj THEN json_type(msg_value, '$.pair') END AS t_pair,
           CASE WHEN is_obj THEN json_type(msg_value, '$.timestamp') END AS t_ts,
           CASE WHEN is_obj THEN json_type(msg_value, '$.source') END AS t_source
    FROM obj
),
flagged AS (
    SELECT *,
           is_obj
           AND coalesce(t_price IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), true)
           AND coalesce(t_coin IN ('NULL', 'VARCHAR'), true)
           AND coalesce(t_pair IN ('NULL', 'VARCHAR'), true)
           AND coalesce(t_ts IN ('NULL', 'VARCHAR'), true)
           AND coalesce(t_source IN ('NULL', 'VARCHAR'), true) AS ok
    FROM typed_fields
),
decoded AS (
    SELECT kafka_partition, kafka_offset, msg_key, broker_time,
           CASE WHEN ok THEN json_extract_string(msg_value, '$.coin') END AS coin,
           CASE WHEN ok THEN TRY_CAST(json_extract(msg_value, '$.price_usd') AS DOUBLE) END AS price_usd,
           CASE WHEN ok THEN json_extract_string(msg_value, '$.pair') END AS pair,
           CASE WHEN ok THEN json_extract_string(msg_value, '$.timestamp') END AS timestamp_text,
           CASE WHEN ok THEN json_extract_string(msg_value, '$.source') END AS source,
           NOT ok AS malformed,
           CASE WHEN ok THEN json_extract_string(msg_value, '$.price_usd') END AS price_text
    FROM flagged
)
SELECT * EXCLUDE (price_text) FROM decoded
