WITH both_sources AS (
    SELECT satellite_id, timestamp_utc,
           min(battery_v) FILTER (isfinite(battery_v)) AS battery_v,
           min(cpu_temp_c) FILTER (isfinite(cpu_temp_c)) AS cpu_temp_c
    FROM (
        SELECT satellite_id, timestamp_utc, battery_v, cpu_temp_c FROM flat_telemetry
        UNION ALL
        SELECT satellite_id, timestamp_utc, battery_v, cpu_temp_c FROM accepted_frames
    )
    GROUP BY satellite_id, timestamp_utc
)
SELECT satellite_id, date_trunc('hour', timestamp_utc) AS hour_start, count(*) AS messages,
       min(battery_v) AS min_battery_v, max(battery_v) AS max_battery_v,
       avg(battery_v) AS mean_battery_v, max(cpu_temp_c) AS max_cpu_temp_c
FROM both_sources
GROUP BY satellite_id, hour_start
