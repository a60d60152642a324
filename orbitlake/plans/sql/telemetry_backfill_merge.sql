WITH final_rows AS (
    SELECT satellite_id, day, battery_v, false AS added FROM flat_telemetry
    UNION ALL
    SELECT satellite_id, day, battery_v, true
    FROM accepted_frames ANTI JOIN flat_telemetry USING (satellite_id, timestamp_utc)
    QUALIFY arrival = min(arrival) OVER (PARTITION BY satellite_id, timestamp_utc)
)
SELECT satellite_id, day, count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS inserted, count(*) AS rows_after,
       min(battery_v) FILTER (isfinite(battery_v)) AS min_battery_v
FROM final_rows
GROUP BY satellite_id, day
