WITH marked AS (
    SELECT *, coalesce(micros - lag(micros) OVER w > 60e6, true) AS opens
    FROM merged_messages
    WINDOW w AS (PARTITION BY satellite_id ORDER BY micros)
), counted AS (
    SELECT *, sum(opens::INT) OVER w AS stretch, count(*) FILTER (state = 'NOMINAL') OVER w AS ticks
    FROM marked
    WINDOW w AS (PARTITION BY satellite_id ORDER BY micros)
)
SELECT satellite_id, timestamp_utc, lag(timestamp_utc) OVER w AS previous_time,
       ticks - lag(ticks) OVER w AS nominal_messages,
       CASE WHEN nominal_messages < 10 THEN 'early' ELSE 'late' END AS verdict
FROM counted
WHERE state = 'NOMINAL' AND list_contains(apids, 102)
WINDOW w AS (PARTITION BY satellite_id, stretch ORDER BY micros)
QUALIFY nominal_messages <> 10
