SELECT topic, frame_partition, frame_offset, frame_time,
       CASE WHEN doc IS NULL THEN 'malformed_json'
            WHEN satellite_id IS NULL THEN 'missing_id'
            ELSE 'bad_timestamp' END AS reason,
       hex(frame_key) AS key_hex, hex(frame_value) AS value_hex
FROM parsed_frames
WHERE satellite_id IS NULL OR timestamp_utc IS NULL
