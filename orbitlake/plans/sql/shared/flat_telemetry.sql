-- The bronze rows with a column per reading, their times in UTC.
SELECT satellite_id, satellite_name, state, payload_packets,
       epoch_us(timestamp_utc) AS micros,
       make_timestamp(micros) AS timestamp_utc,
       make_timestamp(micros)::DATE AS day,
       unnest(orbital), unnest(power), unnest(thermal),
       coalesce([p.apid FOR p IN payload_packets], []) AS apids
FROM satellite_telemetry
