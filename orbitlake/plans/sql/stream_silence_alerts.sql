SELECT satellite_id, frame_time AS last_heard, frame_time + INTERVAL 300 SECOND AS alert_time,
       lead(frame_time) OVER (PARTITION BY satellite_id ORDER BY frame_time) AS resumed_at
FROM (SELECT DISTINCT satellite_id, frame_time FROM accepted_frames)
QUALIFY coalesce(resumed_at, max(frame_time) OVER ()) > alert_time
