-- Newest tick per coin, the three newest of those.
WITH lt AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY coin ORDER BY event_time DESC, id DESC) AS rn
        FROM tick_rows_enriched)
    WHERE rn = 1
    ORDER BY event_time DESC, id DESC
    LIMIT 3
)
SELECT * FROM lt ORDER BY event_time DESC, id DESC
