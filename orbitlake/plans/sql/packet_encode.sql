WITH clocked AS (
    SELECT *, coalesce(user_data, ''::BLOB) AS body,
           epoch_us(ts) - epoch_us(TIMESTAMP '2000-01-01 12:00:00') AS elapsed,
           CASE WHEN apid IS NOT NULL AND octet_length(body) <= 65530
                     AND elapsed >= 0 AND elapsed // 86400000000 <= 65535
                THEN elapsed // 1000 END AS millis
    FROM packet_inputs
    WHERE sequence_count IS NOT NULL
)
SELECT satellite_id, apid, sequence_count, make_timestamp(epoch_us(ts)) AS ts, 'TM' AS packet_type,
       (millis // 86400000)::INT AS cds_day, (millis % 86400000)::INT AS cds_ms,
       to_base64(unhex(printf(
           '%04X%04X%04X%04X%08X', 2048 + (apid & 2047), 49152 + (sequence_count & 16383),
           octet_length(body) + 5, cds_day, cds_ms
       )) || body) AS raw_b64
FROM clocked
