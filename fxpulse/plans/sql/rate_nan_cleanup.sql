-- NaN text (trimmed, any case) in prev_rate and pct_change becomes NULL.
SELECT id, currency_pair, base, quote, rate,
       CASE WHEN lower(trim(prev_rate)) = 'nan' THEN NULL ELSE prev_rate END AS prev_rate,
       CASE WHEN lower(trim(pct_change)) = 'nan' THEN NULL ELSE pct_change END AS pct_change,
       rate_date, source, ingested_at, transformed_at
FROM rate_history
