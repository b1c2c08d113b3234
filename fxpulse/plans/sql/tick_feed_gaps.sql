-- Per coin, consecutive stored ticks more than 120 seconds apart.
WITH ordered AS (
    SELECT coin, event_time AS gap_start,
           lead(event_time) OVER (PARTITION BY coin ORDER BY event_time, id) AS gap_end
    FROM tick_rows
)
SELECT coin, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM ordered
WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 120000000
