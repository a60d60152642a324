WITH sensors AS (
    SELECT satellite_id, timestamp_utc, micros,
           unnest(['cpu', 'battery', 'structure']) AS sensor,
           unnest([cpu_temp_c, battery_temp_c, structure_temp_c]) AS value_c
    FROM merged_messages
), marked AS (
    SELECT *, coalesce(micros - lag(micros) OVER w > 60e6 OR value_c <> lag(value_c) OVER w, true)
                  AS opens
    FROM sensors
    WHERE value_c IS NOT NULL
    WINDOW w AS (PARTITION BY satellite_id, sensor ORDER BY micros)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY satellite_id, sensor ORDER BY micros) AS run
    FROM marked
)
SELECT satellite_id, sensor, min(timestamp_utc) AS start_time, max(timestamp_utc) AS end_time,
       count(*) AS messages, value_c
FROM numbered
GROUP BY satellite_id, sensor, run, value_c
HAVING messages >= 20
