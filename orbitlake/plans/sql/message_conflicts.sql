WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY satellite_id, micros) AS copies FROM flat_telemetry
)
SELECT satellite_id, timestamp_utc, reading, copies, min(v) AS least, max(v) AS greatest
FROM counted UNPIVOT (v FOR reading IN (
       altitude_km, latitude_deg, longitude_deg, velocity_km_s, phase_rad,
       battery_v, solar_w, consumption_w, cpu_temp_c, battery_temp_c, structure_temp_c))
WHERE isfinite(v)
GROUP BY satellite_id, timestamp_utc, reading, copies
HAVING count(DISTINCT v) > 1
