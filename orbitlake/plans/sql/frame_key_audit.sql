SELECT satellite_id, topic, count(*) AS frames, count(*) - count(frame_key) AS unkeyed,
       count(*) FILTER (frame_key <> encode(satellite_id)) AS miskeyed,
       count(DISTINCT frame_partition) AS partitions, partitions = 1 AS ordered
FROM accepted_frames
GROUP BY satellite_id, topic
