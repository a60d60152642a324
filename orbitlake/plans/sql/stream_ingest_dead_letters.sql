SELECT CASE WHEN doc IS NULL THEN 'malformed_json'
            WHEN satellite_id IS NULL THEN 'missing_id'
            WHEN timestamp_utc IS NULL THEN 'bad_timestamp'
            ELSE 'stored' END AS outcome,
       (CASE outcome WHEN 'stored' THEN timestamp_utc ELSE frame_time END)::DATE AS day,
       count(*) AS frames
FROM parsed_frames
GROUP BY ALL
