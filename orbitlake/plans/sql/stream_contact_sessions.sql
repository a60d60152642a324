WITH marked AS (
    SELECT *, coalesce(timestamp_utc > lag(timestamp_utc) OVER w + INTERVAL 1 MINUTE, true) AS opens
    FROM accepted_frames
    WHERE frame_time <= timestamp_utc + INTERVAL 1 HOUR
    WINDOW w AS (PARTITION BY satellite_id ORDER BY timestamp_utc)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY satellite_id ORDER BY timestamp_utc) AS run
    FROM marked
)
SELECT satellite_id, min(timestamp_utc) AS start_time, max(timestamp_utc) AS end_time,
       count(*) AS frames, sum(octet_length(frame_value))::BIGINT AS value_bytes,
       sum(coalesce(len(elements), 0))::BIGINT AS packets
FROM numbered
GROUP BY satellite_id, run
