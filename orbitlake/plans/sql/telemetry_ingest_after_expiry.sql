SELECT satellite_id, day, count(*) AS stored_rows,
       min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time
FROM accepted_frames
WHERE frame_time < TIMESTAMP '2026-03-31' OR frame_time >= TIMESTAMP '2026-04-02'
GROUP BY satellite_id, day
