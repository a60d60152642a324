SELECT day, reading, count(*) AS stored_rows,
       count(*) FILTER (v IS NULL) AS null_values, count(*) FILTER (NOT isfinite(v)) AS non_finite,
       min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value,
       count(DISTINCT satellite_id) FILTER (v IS NULL OR NOT isfinite(v)) AS satellites_affected
FROM flat_telemetry UNPIVOT INCLUDE NULLS (v FOR reading IN (
       altitude_km, latitude_deg, longitude_deg, velocity_km_s, phase_rad,
       battery_v, solar_w, consumption_w, cpu_temp_c, battery_temp_c, structure_temp_c))
GROUP BY day, reading
