WITH objects AS (
    SELECT *, try(decode(frame_value)) AS text,
           CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS doc
    FROM app_event_frames
)
SELECT topic, frame_partition, frame_offset, make_timestamp(epoch_us(frame_time)) AS frame_time,
       TRY_CAST(regexp_extract(doc->'user_id', '^-?\d+$') AS BIGINT) AS user_id,
       doc->>'event' AS event, doc->>'status' AS status, doc->>'data' AS data
FROM objects
WHERE user_id IS NOT NULL AND event IS NOT NULL
