-- FIFO-buffer trailing mean per coin in arrival order (broker time, partition, offset).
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
),
checked AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp_text,
                    '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?')
                THEN TRY_CAST(timestamp_text AS TIMESTAMPTZ) END AS parsed
    FROM decoded
),
validated AS (
    SELECT kafka_partition, kafka_offset, broker_time, coin, pair, price_usd,
           coalesce(source, 'coinbase_stream') AS source,
           CASE WHEN reject_reason IS NULL THEN parsed END AS event_time,
           reject_reason, price_text
    FROM (
        SELECT *,
               CASE WHEN malformed THEN 'malformed'
                    WHEN coin IS NULL OR price_usd IS NULL OR pair IS NULL OR timestamp_text IS NULL THEN 'missing_field'
                    WHEN price_usd <= 0 OR isnan(price_usd) OR isinf(price_usd) THEN 'invalid_price'
                    WHEN coin NOT IN ('BTC', 'ETH', 'SOL') THEN 'unknown_coin'
                    WHEN parsed IS NULL THEN 'bad_timestamp'
               END AS reject_reason
        FROM checked)
),
raw AS (
    SELECT kafka_partition, kafka_offset, coin, pair, TRY_CAST(price_text AS DECIMAL(18,6)) AS price_usd,
           event_time, source, broker_time
    FROM validated WHERE reject_reason IS NULL
),
k AS (
    SELECT *, epoch_us(event_time) AS t, CAST(price_usd * 1000000 AS HUGEINT) AS m FROM raw
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY coin ORDER BY broker_time, kafka_partition, kafka_offset) AS idx FROM k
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
SELECT kafka_partition, kafka_offset, coin, pair, price_usd, event_time, vwap_1min, CASE WHEN v IS NULL OR v = 0 THEN NULL ELSE TRY_CAST(sign(m - v) * ((2 * abs(m - v) * 1000000 + v) // (2 * v)) / 10000 AS DECIMAL(10,4)) END AS pct_from_vwap
FROM meaned
