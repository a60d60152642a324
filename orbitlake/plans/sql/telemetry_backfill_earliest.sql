SELECT day, count(*) FILTER (stored) AS rows_before, count(*) AS rows_after,
       count(DISTINCT (satellite_id, timestamp_utc)) AS distinct_messages
FROM (
    SELECT satellite_id, timestamp_utc, day, true AS stored FROM flat_telemetry
    UNION ALL
    SELECT satellite_id, timestamp_utc, day, false FROM accepted_frames
)
GROUP BY day
