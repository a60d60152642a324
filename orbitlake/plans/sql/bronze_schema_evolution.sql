SELECT satellite_id, make_timestamp(epoch_us(timestamp_utc)) AS timestamp_utc, state,
       NULL AS firmware, power.battery_v, NULL AS bus_a
FROM satellite_telemetry
UNION ALL
SELECT satellite_id, timestamp_utc, state, doc->>'firmware', battery_v,
       TRY_CAST((doc->'$.power.bus_a')::VARCHAR AS DOUBLE)
FROM accepted_frames
