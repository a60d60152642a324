SELECT satellite_id, timestamp_utc, copies, state,
       coalesce(state IN ('NOMINAL', 'ECLIPSE', 'SAFE_MODE', 'DOWNLINK_PASS'), false)
           AS known_state,
       m.altitude_km, latitude_deg, longitude_deg, velocity_km_s, phase_rad,
       battery_v, solar_w, consumption_w, cpu_temp_c, battery_temp_c, structure_temp_c,
       phase_rad BETWEEN 0.64 * pi() AND 1.36 * pi() AS in_eclipse,
       phase_rad < 0.1 OR phase_rad > 2 * pi() - 0.1 AS in_downlink,
       satellite_name AS fleet_name, coalesce(tick_interval_s, 1) AS tick_interval_s
FROM merged_messages m LEFT JOIN satellite_fleet USING (satellite_id)
