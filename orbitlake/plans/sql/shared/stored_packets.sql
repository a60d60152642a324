-- The packet elements of the bronze rows, with what their bytes say.
WITH listed AS (
    SELECT *, unnest(payload_packets) AS packet,
           unnest(range(len(payload_packets)))::INT AS packet_index
    FROM flat_telemetry
), headers AS (
    SELECT satellite_id, timestamp_utc, micros, day, latitude_deg, longitude_deg, packet_index,
           packet.apid, packet.sequence_count, packet.cds_day, packet.cds_ms,
           octet_length(packet.raw_data) AS size,
           CASE WHEN size >= 12 THEN hex(packet.raw_data) END AS digits,
           ('0x' || digits[1:4])::INT % 2048 AS header_apid,
           ('0x' || digits[5:8])::INT % 16384 AS header_count,
           ('0x' || digits[9:12])::INT AS length_field,
           ('0x' || digits[13:16])::INT AS header_day,
           ('0x' || digits[17:24])::BIGINT AS header_ms,
           digits[25:] AS user_data_hex
    FROM listed
)
SELECT *,
       TIMESTAMP '2000-01-01 12:00:00' + to_days(header_day) + to_milliseconds(header_ms)
           AS packet_time,
       CASE WHEN size IS NULL THEN 'missing'
            WHEN size < 12 THEN 'short'
            WHEN size <> length_field + 7 THEN 'bad_length'
            WHEN apid = header_apid AND sequence_count = header_count
                 AND cds_day = header_day AND cds_ms = header_ms THEN 'ok'
            ELSE 'envelope_mismatch' END AS status
FROM headers
