WITH sensors AS (
    SELECT satellite_id, timestamp_utc, micros, coalesce(tick_interval_s, 1) AS tick,
           unnest(['cpu', 'battery', 'structure']) AS sensor,
           unnest([cpu_temp_c, battery_temp_c, structure_temp_c]) AS reading_c,
           unnest([cpu_target_c, battery_target_c, structure_target_c]) AS target,
           unnest([cpu_rate, battery_rate, structure_rate]) AS rate
    FROM merged_messages
    LEFT JOIN state_profiles USING (state)
    LEFT JOIN satellite_fleet USING (satellite_id)
)
SELECT satellite_id, timestamp_utc, sensor, lag(reading_c) OVER w AS previous_c, reading_c,
       reading_c - (previous_c + (target - previous_c) * rate * tick) AS residual_c
FROM sensors
WINDOW w AS (PARTITION BY satellite_id, sensor ORDER BY micros)
QUALIFY micros - lag(micros) OVER w <= 60e6
    AND round(abs(residual_c), 6) > CASE sensor WHEN 'structure' THEN 0.5 ELSE 0.3 END
