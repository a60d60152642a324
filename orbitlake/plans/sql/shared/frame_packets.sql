-- The packet elements of the accepted frames.
WITH listed AS (
    SELECT *, unnest(elements) AS packet, unnest(range(len(elements)))::INT AS packet_index
    FROM accepted_frames
), stripped AS (
    SELECT *, regexp_replace(packet->>'raw_b64', '\s', '', 'g') AS b64 FROM listed
)
SELECT topic, frame_partition, frame_offset, arrival, packet_index,
       satellite_id, timestamp_utc, latitude_deg, longitude_deg,
       TRY_CAST(regexp_extract(packet->'apid', '^-?\d+$') AS INT) AS apid,
       TRY_CAST(regexp_extract(packet->'sequence_count', '^-?\d+$') AS INT) AS sequence_count,
       TRY_CAST(regexp_extract(packet->'cds_day', '^-?\d+$') AS INT) AS cds_day,
       TRY_CAST(regexp_extract(packet->'cds_ms', '^-?\d+$') AS INT) AS cds_ms,
       packet->>'packet_type' AS packet_type,
       CASE WHEN regexp_full_match(
                b64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}(==)?|[A-Za-z0-9+/]{3}=?)?')
            THEN hex(from_base64(b64 || repeat('=', (4 - length(b64) % 4) % 4))) END AS raw_hex
FROM stripped
