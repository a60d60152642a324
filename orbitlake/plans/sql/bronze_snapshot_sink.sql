SELECT satellite_id, day, count(*) AS stored_rows, count(DISTINCT timestamp_utc) AS distinct_times,
       min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time
FROM accepted_frames
GROUP BY ALL
