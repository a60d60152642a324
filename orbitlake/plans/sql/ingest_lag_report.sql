WITH marked AS (
    SELECT satellite_id, frame_time::DATE AS day,
           epoch_us(frame_time) - epoch_us(timestamp_utc) AS lag_us,
           arrival > min(arrival) OVER (PARTITION BY satellite_id, timestamp_utc) AS again,
           timestamp_utc < max(timestamp_utc) OVER (PARTITION BY satellite_id ORDER BY arrival)
               AS overtaken
    FROM accepted_frames
)
SELECT satellite_id, day, count(*) AS frames,
       count(*) FILTER (again) AS repeated, count(*) FILTER (overtaken) AS out_of_order,
       list(lag_us ORDER BY lag_us)[(frames + 1) // 2] AS median_lag_us,
       list(lag_us ORDER BY lag_us)[(99 * frames + 99) // 100] AS p99_lag_us,
       max(lag_us) AS max_lag_us
FROM marked
GROUP BY satellite_id, day
