-- One row per satellite and time, with each field's least usable value.
SELECT satellite_id, timestamp_utc, micros, day, count(*) AS copies, min(state) AS state,
       flatten(list(apids)) AS apids,
       min(altitude_km) FILTER (isfinite(altitude_km)) AS altitude_km,
       min(latitude_deg) FILTER (isfinite(latitude_deg)) AS latitude_deg,
       min(longitude_deg) FILTER (isfinite(longitude_deg)) AS longitude_deg,
       min(velocity_km_s) FILTER (isfinite(velocity_km_s)) AS velocity_km_s,
       min(phase_rad) FILTER (isfinite(phase_rad)) AS phase_rad,
       min(battery_v) FILTER (isfinite(battery_v)) AS battery_v,
       min(solar_w) FILTER (isfinite(solar_w)) AS solar_w,
       min(consumption_w) FILTER (isfinite(consumption_w)) AS consumption_w,
       min(cpu_temp_c) FILTER (isfinite(cpu_temp_c)) AS cpu_temp_c,
       min(battery_temp_c) FILTER (isfinite(battery_temp_c)) AS battery_temp_c,
       min(structure_temp_c) FILTER (isfinite(structure_temp_c)) AS structure_temp_c
FROM flat_telemetry
GROUP BY satellite_id, timestamp_utc, micros, day
