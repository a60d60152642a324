SELECT satellite_id, timestamp_utc, state, battery_v
FROM accepted_frames
LEFT JOIN (
    SELECT topic, frame_partition, max(frame_offset) AS backlog_end
    FROM parsed_frames
    WHERE frame_time < TIMESTAMP '2026-04-01'
    GROUP BY topic, frame_partition
) USING (topic, frame_partition)
WHERE backlog_end IS NULL OR frame_offset > backlog_end
