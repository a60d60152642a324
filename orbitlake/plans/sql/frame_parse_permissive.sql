SELECT topic, frame_partition, frame_offset, frame_time,
       satellite_id, state, battery_v, timestamp_text, timestamp_utc
FROM parsed_frames
