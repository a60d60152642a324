SELECT satellite_id, timestamp_utc, state, latitude_deg, longitude_deg, battery_v
FROM flat_telemetry
WHERE timestamp_utc >= TIMESTAMP '2026-03-07 18:00:00'
  AND timestamp_utc < TIMESTAMP '2026-03-16 06:00:00'
