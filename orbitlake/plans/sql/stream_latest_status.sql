SELECT satellite_id, timestamp_utc, satellite_name, state, latitude_deg, longitude_deg,
       battery_v, cpu_temp_c, count(*) OVER (PARTITION BY satellite_id) AS frames
FROM accepted_frames
QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY timestamp_utc DESC, arrival DESC) = 1
