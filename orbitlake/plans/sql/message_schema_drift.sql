WITH expected(prefix, field, kind) AS (
    SELECT '', unnest(['satellite_id', 'satellite_name', 'timestamp_utc', 'state']), 'VARCHAR'
    UNION ALL SELECT '', unnest(['orbital', 'power', 'thermal']), 'OBJECT'
    UNION ALL SELECT '', 'payload_packets', 'ARRAY'
    UNION ALL SELECT 'orbital.', unnest(
        ['altitude_km', 'latitude_deg', 'longitude_deg', 'velocity_km_s', 'phase_rad']), 'DOUBLE'
    UNION ALL SELECT 'power.', unnest(['battery_v', 'solar_w', 'consumption_w']), 'DOUBLE'
    UNION ALL SELECT 'thermal.', unnest(
        ['cpu_temp_c', 'battery_temp_c', 'structure_temp_c']), 'DOUBLE'
), objects AS (
    FROM (
        SELECT arrival, frame_time, unnest(['', 'orbital.', 'power.', 'thermal.']) AS prefix,
               unnest([doc, (doc->'orbital'), (doc->'power'), (doc->'thermal')]) AS part
        FROM parsed_frames
    )
    WHERE json_type(part) = 'OBJECT'
), issues AS (
    SELECT arrival, frame_time, prefix || field AS field_path, 'unknown' AS issue
    FROM (SELECT *, unnest(json_keys(part)) AS field FROM objects)
    ANTI JOIN expected USING (prefix, field)
    UNION ALL
    SELECT arrival, frame_time, prefix || field,
           CASE regexp_replace(coalesce(json_type(part, field), 'NULL'), 'U?BIGINT', 'DOUBLE')
               WHEN 'NULL' THEN 'absent' WHEN kind THEN NULL ELSE 'wrong_type' END
    FROM objects JOIN expected USING (prefix)
)
SELECT frame_time::DATE AS day, field_path, issue,
       count(DISTINCT arrival) AS frames, min(frame_time) AS first_seen
FROM issues
WHERE issue IS NOT NULL
GROUP BY ALL
