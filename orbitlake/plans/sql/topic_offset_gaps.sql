SELECT topic, frame_partition,
       lag(frame_offset) OVER w + 1 AS first_missing, frame_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing,
       make_timestamp(epoch_us(lag(frame_time) OVER w)) AS time_before,
       make_timestamp(epoch_us(frame_time)) AS time_after
FROM telemetry_frames
WINDOW w AS (PARTITION BY topic, frame_partition ORDER BY frame_offset)
QUALIFY missing > 0
