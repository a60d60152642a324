-- The frames that the ingest stores.
SELECT *, timestamp_utc::DATE AS day,
       CASE WHEN json_type(doc, '$.payload_packets') = 'ARRAY'
            THEN json_extract(doc, '$.payload_packets[*]') END AS elements
FROM parsed_frames
WHERE satellite_id IS NOT NULL AND timestamp_utc IS NOT NULL
