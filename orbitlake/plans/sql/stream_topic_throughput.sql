SELECT topic, frame_partition,
       date_trunc('hour', make_timestamp(epoch_us(frame_time))) AS window_start,
       count(*) AS frames, coalesce(sum(octet_length(frame_value)), 0)::BIGINT AS value_bytes,
       min(frame_offset) AS first_offset, max(frame_offset) AS last_offset
FROM telemetry_frames
GROUP BY ALL
