WITH sensors AS (
    SELECT *, unnest(['cpu', 'battery']) AS sensor, unnest([cpu_temp_c, battery_temp_c]) AS value_c,
           unnest([30, 15]) AS low, unnest([45, 30]) AS high
    FROM merged_messages
), sided AS (
    SELECT *, CASE WHEN state = 'NOMINAL' AND value_c < low THEN 'low'
                   WHEN state = 'NOMINAL' AND value_c > high THEN 'high'
                   ELSE 'fine' END AS side
    FROM sensors
), marked AS (
    SELECT *, coalesce(micros - lag(micros) OVER w > 60e6 OR side <> lag(side) OVER w, true)
                  AS opens
    FROM sided
    WINDOW w AS (PARTITION BY satellite_id, sensor ORDER BY micros)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY satellite_id, sensor ORDER BY micros) AS run
    FROM marked
)
SELECT satellite_id, sensor, min(timestamp_utc) AS start_time, max(timestamp_utc) AS end_time, side,
       count(*) AS messages,
       CASE side WHEN 'low' THEN min(value_c) ELSE max(value_c) END AS extreme_c
FROM numbered
WHERE side <> 'fine'
GROUP BY satellite_id, sensor, run, side
