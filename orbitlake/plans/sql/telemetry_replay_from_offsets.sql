SELECT topic, frame_partition, frame_offset, satellite_id, timestamp_utc, state
FROM accepted_frames
JOIN (
    SELECT topic, frame_partition, (min(frame_offset) + max(frame_offset)) >> 1 AS middle
    FROM telemetry_frames
    GROUP BY topic, frame_partition
) USING (topic, frame_partition)
WHERE frame_offset >= middle
