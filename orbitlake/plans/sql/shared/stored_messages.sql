-- What an ingest of the whole topic stores, flattened.
SELECT satellite_id, satellite_name, timestamp_utc, state,
       altitude_km, latitude_deg, longitude_deg, velocity_km_s, phase_rad,
       battery_v, solar_w, consumption_w, cpu_temp_c, battery_temp_c, structure_temp_c,
       len(elements)::INT AS packet_count,
       CASE WHEN elements IS NOT NULL THEN coalesce(listed, '') END AS packets_hex
FROM accepted_frames
LEFT JOIN (
    SELECT arrival, string_agg(coalesce(raw_hex, '-'), ',' ORDER BY packet_index) AS listed
    FROM frame_packets
    GROUP BY arrival
) USING (arrival)
