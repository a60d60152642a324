WITH marked AS (
    SELECT *, (micros - lag(micros) OVER w) / 1e6 AS gap_s, coalesce(gap_s > 60, true) AS opens
    FROM merged_messages
    WHERE phase_rad < 0.1 OR phase_rad > 2 * pi() - 0.1
    WINDOW w AS (PARTITION BY satellite_id ORDER BY micros)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY satellite_id ORDER BY micros) AS run
    FROM marked
)
SELECT satellite_id, min(timestamp_utc) AS start_time, max(timestamp_utc) AS end_time,
       count(*) AS messages,
       count(*) FILTER (state = 'DOWNLINK_PASS') AS downlink_messages,
       count(*) FILTER (state = 'SAFE_MODE') AS safe_mode_messages,
       downlink_messages / messages AS utilisation,
       max(cpu_temp_c) AS peak_cpu_temp_c, max(gap_s) FILTER (opens) AS wait_s
FROM numbered
GROUP BY satellite_id, run
