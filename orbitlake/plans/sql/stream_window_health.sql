WITH placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp_utc) - to_minutes(unnest([0, 5]))
                  AS window_start
    FROM accepted_frames
    WHERE frame_time <= timestamp_utc + INTERVAL 1 HOUR
)
SELECT satellite_id, window_start, count(*) AS frames,
       count(*) FILTER (state = 'SAFE_MODE') AS safe_mode_frames,
       min(battery_v) FILTER (isfinite(battery_v)) AS min_battery_v,
       avg(battery_v) FILTER (isfinite(battery_v)) AS mean_battery_v,
       max(cpu_temp_c) FILTER (isfinite(cpu_temp_c)) AS max_cpu_temp_c
FROM placed
GROUP BY satellite_id, window_start
