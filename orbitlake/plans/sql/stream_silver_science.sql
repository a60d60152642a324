WITH sized AS MATERIALIZED (
    FROM frame_packets WHERE apid = 102 AND length(raw_hex) = 32
), decoded AS (
    SELECT *, ('0x' || raw_hex[25:32])::BIGINT AS bits,
           (bits >> 23) & 255 AS exponent,
           CASE WHEN bits >> 31 = 1 THEN -1 ELSE 1 END * CASE
               WHEN exponent = 0 THEN (bits & 8388607) * pow(2, -149)
               WHEN exponent < 255 THEN (1 + (bits & 8388607) / 8388608) * pow(2, exponent - 127)
           END AS science_value
    FROM sized
    WHERE TRY_CAST('0x' || raw_hex[1:4] AS INT) % 2048 = apid
      AND TRY_CAST('0x' || raw_hex[5:8] AS INT) % 16384 = sequence_count
      AND raw_hex[9:24] = printf('0009%04X%08X', cds_day, cds_ms)
)
SELECT topic, frame_partition, frame_offset, packet_index, satellite_id, sequence_count,
       TIMESTAMP '2000-01-01 12:00:00' + to_days(cds_day) + to_milliseconds(cds_ms) AS packet_time,
       latitude_deg, longitude_deg, science_value
FROM decoded
WHERE science_value IS NOT NULL
