WITH kept AS (
    SELECT *, lead(micros) OVER w AS next_micros,
           lead(battery_v) OVER w AS next_v, lead(cpu_temp_c) OVER w AS next_c
    FROM merged_messages
    WHERE battery_v IS NOT NULL AND cpu_temp_c IS NOT NULL
    WINDOW w AS (PARTITION BY satellite_id ORDER BY micros)
), candidates AS (
    SELECT *, (micros // 30000000 + unnest([0, 1, 2])) * 30000000 AS grid FROM kept
), placed AS (
    SELECT *, (grid - micros) / (next_micros - micros) AS share
    FROM candidates
    WHERE grid = micros OR (grid > micros AND grid < next_micros AND next_micros - micros <= 60e6)
)
SELECT satellite_id, make_timestamp(grid) AS grid_time, state,
       battery_v + coalesce((next_v - battery_v) * share, 0) AS battery_v,
       cpu_temp_c + coalesce((next_c - cpu_temp_c) * share, 0) AS cpu_temp_c
FROM placed
