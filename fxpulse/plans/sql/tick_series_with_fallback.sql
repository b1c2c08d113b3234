-- Per tracked coin: the 30-minute series, or the 60-minute one when that is empty.
WITH wide AS (
    SELECT * FROM tick_rows_enriched
    WHERE coin IN ('BTC', 'ETH', 'SOL') AND event_time >= TIMESTAMPTZ '2025-12-24 00:00:00+00' - INTERVAL 60 MINUTE
),
narrow AS (SELECT DISTINCT coin FROM wide WHERE event_time >= TIMESTAMPTZ '2025-12-24 00:00:00+00' - INTERVAL 30 MINUTE)
SELECT CASE WHEN coin IN (SELECT coin FROM narrow) THEN 30 ELSE 60 END AS lookback_minutes,
       id, coin, pair, price_usd, vwap_1min, pct_from_vwap, event_time, processed_at
FROM wide
WHERE coin NOT IN (SELECT coin FROM narrow) OR event_time >= TIMESTAMPTZ '2025-12-24 00:00:00+00' - INTERVAL 30 MINUTE
ORDER BY coin, event_time, id
