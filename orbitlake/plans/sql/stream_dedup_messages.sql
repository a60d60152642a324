SELECT satellite_id, timestamp_utc, topic, frame_partition, frame_offset,
       state, battery_v, cpu_temp_c
FROM accepted_frames
QUALIFY arrival = min(arrival) OVER (PARTITION BY satellite_id, timestamp_utc)
