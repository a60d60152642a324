-- Every frame with its JSON object, `doc`, and the message's fields.
-- A JSON string keeps its quotes as VARCHAR, so only JSON numbers survive the casts.
WITH texts AS (
    SELECT * REPLACE (make_timestamp(epoch_us(frame_time)) AS frame_time),
           try(decode(frame_value)) AS text
    FROM telemetry_frames
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS doc FROM texts
), timed AS (
    SELECT *, regexp_extract(
        doc->>'timestamp_utc',
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])(0\d|1[0-8]):([0-5]\d))?)?$',
        ['date', 'clock', 'sign', 'hours', 'minutes']) AS t
    FROM objects
)
SELECT frame_key, frame_value, topic, frame_partition, frame_offset, frame_time, doc,
       row_number() OVER (ORDER BY frame_time, topic, frame_partition, frame_offset) AS arrival,
       doc->>'satellite_id' AS satellite_id,
       doc->>'satellite_name' AS satellite_name,
       doc->>'state' AS state,
       doc->>'timestamp_utc' AS timestamp_text,
       TRY_CAST(trim(t.date || ' ' || t.clock) AS TIMESTAMP) - to_minutes(coalesce(
           60 * TRY_CAST(t.sign || t.hours AS INT) + TRY_CAST(t.sign || t.minutes AS INT), 0
       )) AS timestamp_utc,
       TRY_CAST((doc->'$.orbital.altitude_km')::VARCHAR AS DOUBLE) AS altitude_km,
       TRY_CAST((doc->'$.orbital.latitude_deg')::VARCHAR AS DOUBLE) AS latitude_deg,
       TRY_CAST((doc->'$.orbital.longitude_deg')::VARCHAR AS DOUBLE) AS longitude_deg,
       TRY_CAST((doc->'$.orbital.velocity_km_s')::VARCHAR AS DOUBLE) AS velocity_km_s,
       TRY_CAST((doc->'$.orbital.phase_rad')::VARCHAR AS DOUBLE) AS phase_rad,
       TRY_CAST((doc->'$.power.battery_v')::VARCHAR AS DOUBLE) AS battery_v,
       TRY_CAST((doc->'$.power.solar_w')::VARCHAR AS DOUBLE) AS solar_w,
       TRY_CAST((doc->'$.power.consumption_w')::VARCHAR AS DOUBLE) AS consumption_w,
       TRY_CAST((doc->'$.thermal.cpu_temp_c')::VARCHAR AS DOUBLE) AS cpu_temp_c,
       TRY_CAST((doc->'$.thermal.battery_temp_c')::VARCHAR AS DOUBLE) AS battery_temp_c,
       TRY_CAST((doc->'$.thermal.structure_temp_c')::VARCHAR AS DOUBLE) AS structure_temp_c
FROM timed
